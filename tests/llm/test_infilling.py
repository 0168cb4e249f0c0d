import hashlib
import random

from fleetlake.llm.infilling import Boundaries, fill_in_middle, restored

SCHEMA = "doc_id long, text string, n int, output string"


def test_boundaries_select_every_character():
    rng = random.Random(4)
    samples = ["", "a", "語" * 30_000, "a" * 70_000 + "é" * 40_000 + "😀", "".join(rng.choice("aé語😀") for _ in range(60_000))]
    samples += ["".join(rng.choice("ab é語😀") for _ in range(rng.randint(0, 40))) for _ in range(300)]
    forms = set()
    for text in samples:
        bounds = Boundaries(text.encode())
        forms |= {form for form, _ in bounds.containers}
        assert len(bounds) == len(text)
        ranks = range(len(text) + 1) if len(text) < 50 else [0, len(text), *rng.sample(range(len(text)), 50)]
        for n in ranks:
            assert bounds.select(n) == len(text[:n].encode())
    assert forms == {"run", "array", "bitmap"}


def expected(doc_id, text):
    text = text or ""
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_as_drawn_and_restored(spark):
    rng = random.Random(9)
    rows = [(None, "no id", 1, "x"), (1, None, 1, "x"), (2, "", 1, "x"), (3, "a <M> inside", 1, "x"), (4, "語 word\n" * 40_000, 1, "x"),
            (5, "<", 1, "x"), (6, "<<P<S<M>" + "é", 1, "x")]
    rows += [(i, "".join(rng.choice("ab<>PSM é語😀\n") for _ in range(rng.randint(1, 80))), 1, "x") for i in range(7, 400)]
    rows.append(rows[-1])
    got = fill_in_middle(spark.createDataFrame(rows, SCHEMA)).withColumn("back", restored()).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    texts = dict(r[:2] for r in rows)
    for r in got:
        assert tuple(r)[1:6] == expected(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")


def test_an_empty_table_gives_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
