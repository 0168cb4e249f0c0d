import hashlib
import random

import pytest

from fleetlake.llm.suffix_dedup import remove_repeats
from fleetlake.llm.suffix_sort import common_prefix, repeats, sort_suffixes

SCHEMA = "doc_id long, text string, spans string, text_id int"


def covered(texts, length):
    """For each text the bytes that lie in a string found elsewhere too, by looking up every string."""
    seen = {}
    for k, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            seen.setdefault(text[i:i + length], []).append((k, i))
    marks = [bytearray(len(t)) for t in texts]
    for found in seen.values():
        for k, i in found if len(found) > 1 else ():
            marks[k][i:i + length] = b"\x01" * length
    return marks


def expected(rows, length):
    texts = [(t or "").encode() for _, t, *_ in rows]
    out = []
    for (doc_id, *_), text, mark in zip(rows, texts, covered(texts, length)):
        kept = bytes(c for c, m in zip(text, mark) if not m)
        runs = sum(m and not before for before, m in zip(b"\0" + mark, mark))
        out.append((doc_id, len(text), sum(mark), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found(docs, length, **options):
    return sorted(((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest())
                   for r in remove_repeats(docs, length, **options).collect()), key=str)


def test_sorting_and_repeats_against_all_pairs():
    rng = random.Random(1)
    for _ in range(3000):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 8))) for _ in range(rng.randint(1, 12))]
        order = list(sort_suffixes(texts, 0, rng.choice([0, 1, 2, 8])))
        assert [texts[i] for i, _ in order] == sorted(texts)
        assert all(n == common_prefix(texts[a], texts[b]) for (a, _), (b, n) in zip(order, order[1:]))
        length = rng.randint(1, 6)
        pieces = [(t, rng.randint(0, len(t))) for t in texts]
        want, got = ([set() for _ in pieces] for _ in range(2))
        for i, start, end in repeats(pieces, length):
            got[i] |= set(range(start, end))
        for i, (x, a) in enumerate(pieces):
            for j, (y, b) in enumerate(pieces):
                right, left = common_prefix(x[a:], y[b:]), common_prefix(x[:a][::-1], y[:b][::-1])
                if i != j and left + right >= length:
                    want[i] |= set(range(a - left, a + right))
        assert got == want


@pytest.mark.parametrize("group", [300, 3])  # small groups are cut into cells first
def test_repeats_against_every_string(spark, group):
    rng = random.Random(7)
    letters = [f"{c}" for c in "abcdefgh \n"] + ["é", "語"]

    def text(n):
        return "".join(rng.choice(letters) for _ in range(n))

    shared = [text(n) for n in (30, 41, 60, 200)]
    rows = [(None, None, "x", 1), (0, "", None, None), (1, "a" * 3000, "x", 1), (2, shared[3] * 3, "x", 2), (2, shared[3] * 3, "x", 2)]
    for i in range(3, 90):
        parts = [text(rng.randint(0, 60)) for _ in range(3)]
        parts.insert(1, rng.choice(shared)[rng.choice([0, 0, 3]):])
        if i % 5 == 0:  # a near copy of an earlier text
            parts = [rows[-1][1][:70], text(1), rows[-1][1][71:]]
        rows.append((i, "".join(parts), "x", i))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for length in (40, 64):
        assert found(docs, length, group=group) == expected(rows, length)


def test_long_texts_and_the_usual_length(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(5000)]
    long_text = " ".join(rng.choice(words) for _ in range(40_000))
    rows = [(1, long_text, "", 0), (2, long_text[1000:1399], "", 0), (3, "x" + long_text[5000:5400] + "y", "", 0),
            (4, long_text[-700:], "", 0), (5, " ".join(words[:200]), "", 0)]
    assert found(spark.createDataFrame(rows, SCHEMA), 400) == expected(rows, 400)


def test_an_empty_table_gives_no_rows(spark):
    assert found(spark.createDataFrame([], SCHEMA), 400) == []
