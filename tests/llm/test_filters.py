import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fleetlake.llm import exact_dedup, mixing, packing, quality_rules, simhash

SCHEMA = "doc_id long, text string, source string, lang string"


def made_up(n=120, seed=5):
    """Invented documents with copies, NULLs, odd spaces and one very long text."""
    rng = random.Random(seed)
    words = [f"word{i}" for i in range(300)] + ["É", "a|b", "#"]
    rows = [(0, None, None, None), (1, "", "a", "x"), (2, " \n\t ", "a", None), (3, "word " * 30_000, "b", "x")]
    for i in range(4, n):
        text = rng.choice([" ", "\n", "  "]).join(rng.choice(words) for _ in range(rng.randint(1, 200)))
        if i % 3 == 0 and rows[-1][1]:
            text = re.sub(r"[ \n]+", rng.choice([" ", "\t", "\r\n"]), rows[-1][1])
        rows.append((i, text, rng.choice(["a", "b", "c", None]), "x"))
    return rows


def test_directory_splits_only_full_buckets():
    cells = {0: 90, 1: 20, 7: 5}
    assert exact_dedup.directory(cells, 100, 3) == [0, 1, 2, 2, 3, 3, 3, 3]
    assert exact_dedup.directory(cells, 1000, 3) == [0] * 8
    assert exact_dedup.directory({3: 10**6}, 10, 3) == [0, 0, 1, 2, 3, 3, 3, 3]


def test_exact_groups_match_a_dictionary(spark):
    rows = made_up()
    spaced = {i: re.sub(r"[ \t-\r]+", " ", t or "") for i, t, *_ in rows}
    want = {}
    for i, t in spaced.items():
        same = [j for j, u in spaced.items() if u == t]
        want[i] = (min(same), len(same), min(same) == i, hashlib.sha256(t.encode()).hexdigest())
    docs = spark.createDataFrame(rows, SCHEMA)
    for key in (F.xxhash64, lambda t: F.length(t) % 3 * 2**61, lambda t: F.lit(7)):  # also keys that collide
        got = exact_dedup.exact_groups(docs, bucket_size=20, key=key).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_drop_copies_leaves_one_row_of_each_text(spark):
    rows = [(None, "a b", "s", "x"), (4, "a  b", "s", "y"), (4, "a  b", "s", "y"), (5, "c", None, None), (None, "d", "s", "x")]
    left = exact_dedup.drop_copies(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "source", "lang"]
    assert sorted(r.text for r in left.collect()) == ["a  b", "c", "d"]


def test_repeated_words_against_plain_count():
    rng = random.Random(1)
    for _ in range(200):
        words = [b"ab"[i:i + 1] for i in (rng.getrandbits(1) for _ in range(rng.randint(0, 40)))]
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_shared_lines_deplete_documents(spark):
    notice = " ".join(f"menu{i}" for i in range(25))
    rows = [(i, f"{notice}\nown{i}", "a", "x") for i in range(8)]
    rows += [(100 + i, notice + "\n" + " ".join(f"t{i}w{j}" for j in range(30)), "a", "x") for i in range(3)]
    rows += [(200, notice, "b", "x"), (201, None, None, None), (202, notice, None, "x")]
    rows += [(300 + i, " ".join(f"copied{j}" for j in range(30)), "a", "x") for i in range(9)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in quality_rules.quality_rules(docs, max_documents=5).collect()}
    kept = {i for i, r in got.items() if r.kept}
    assert kept == {0, 100, 101, 102, 200, 202, *range(300, 309)}
    assert got[201].n_words == 0 and got[201].base_failed
    assert got[5].n_shared_words == 25 and not got[5].base_failed
    left = quality_rules.clean_documents(docs, max_documents=5)
    assert left.columns == docs.columns
    texts = {i: t for i, t, *_ in rows if i in kept}
    assert {r.doc_id: r.text for r in left.collect()} == texts | {i: texts[i].split("\n")[1] for i in (100, 101, 102)}


def test_only_boilerplate_lines_leave_a_text(spark):
    own = lambda i: " ".join(f"own{i}x{j}" for j in range(25))
    rows = [(i, f"{own(i)}\n\n  Read\tMORE here \r\n\nend {i}\n", "a", "x") for i in range(8)]
    rows += [(3, rows[3][1], "a", "x"), (3, rows[3][1], "b", "x"), (None, rows[4][1], "a", "x"), (50, own(50) + "\nread more", "a", "x")]
    left = quality_rules.clean_documents(spark.createDataFrame(rows, SCHEMA), max_documents=5).collect()
    first = min(i for i in range(8))
    want = [(i, t if i in (first, 50) or s == "b" else t.replace("  Read\tMORE here \r\n", ""), s, x) for i, t, s, x in rows]
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, want))


def test_boilerplate_is_a_share_of_the_host(spark):
    own = lambda i: " ".join(f"own{i}x{j}" for j in range(25))
    menu = lambda i, n: "\nhome about contact" if i % 10 < n else ""
    rows = [(i, own(i) + menu(i, 5), "small", "x") for i in range(20)]
    rows += [(i, own(i) + menu(i, 1) + ("\nyes." if i % 25 == 3 else ""), "large", "x") for i in range(1000, 2500)]
    got = quality_rules.quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    cut = {r.doc_id: r.n_shared_words for r in got if r.n_shared_words}
    # The menu goes from hosts of any size; a short line that 60 of 1,500 texts happen to have stays.
    assert cut == {i: 3 for i, t, *_ in rows if "home" in t and i not in (0, 1000)}


def test_no_stub_is_left_of_a_text(spark):
    own = lambda i, n: " ".join(f"own{i}x{j}" for j in range(n))
    rows = [(i, own(i, 15 + i) + "\nhome about contact news search help", "a", "x") for i in range(10)]
    left = quality_rules.clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: len(r.text.split()) for r in left} == {0: 21} | {i: 15 + i for i in range(5, 10)}


def test_sources_without_words_get_no_share(spark):
    rows = [(1, "", "a", "x"), (2, None, "a", "x"), (3, "one two", "b", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.mixing_plan(docs, mixing.cycling_weights(docs, [(5.0, 5.0), (2.0, 2.0)])).collect()
    assert {r.doc_id: r.taken for r in plan} == {1: 0, 2: 0, 3: 2}
    late = spark.createDataFrame([("a", 0.0, 1.0), ("b", 0.0, 1.0)], "source string, start_weight double, end_weight double")
    docs = spark.createDataFrame([*rows, (4, " ", "b", "x")], SCHEMA)
    assert {r.doc_id: r.taken for r in mixing.mixing_plan(docs, late).collect()} == {1: 0, 2: 0, 3: 2, 4: 0}


def test_measures_follow_their_definitions():
    text = "É #a\nb | b\n\n#x É\nÉ #a\n \n"
    assert next(iter(quality_rules.measures(text.encode())))[:5] == (9, 12, 4, 1, 0)


def test_mixing_gives_each_source_its_target(spark):
    rows = made_up(400)
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = mixing.cycling_weights(docs, [(6.0, 4.0), (2.0, 2.0), (0.5, 1.5)])
    assert [(r.source, r.start_weight) for r in weights.orderBy(F.col("source").asc_nulls_last()).collect()] == \
        [("a", 6.0), ("b", 2.0), ("c", 0.5), (None, 6.0)]
    plan = mixing.mixing_plan(docs, weights).collect()
    size = {i: len((t or "").encode().split()) for i, t, *_ in rows}
    source = {i: s for i, _, s, _ in rows}
    total = sum(size.values())
    targets = {source[r.doc_id]: r.target for r in plan}
    assert abs(sum(targets.values()) - total) < 1
    for s, target in targets.items():
        own = sum(size[i] for i in size if source[i] == s)
        assert target <= 3 * own + 1e-6
        assert abs(sum(r.taken for r in plan if source[r.doc_id] == s) - target) <= 1
    assert all(r.size == size[r.doc_id] and r.taken <= 3 * r.size for r in plan)
    assert all(0 <= u.position <= 1 for r in plan for u in r.uses)
    assert sorted(plan, key=str) == sorted(mixing.mixing_plan(docs.repartition(7), weights).collect(), key=str)
    mixed = mixing.mix_documents(docs, weights)
    assert mixed.columns == docs.columns
    texts = {i: t for i, t, *_ in rows}
    used = Counter(r.doc_id for r in mixed.collect() if r.text == texts[r.doc_id])
    assert used.total() == mixed.count()  # every text is whole
    assert used == Counter({r.doc_id: n for r in plan if (n := sum(2 * u.words >= r.size for u in r.uses))})
    for s, target in targets.items():
        words = sum(size[i] * n for i, n in used.items() if source[i] == s)
        assert abs(words - target) <= 1 + max(size[i] for i in size if source[i] == s) / 2


def test_curriculum_moves_sources_in_time(spark):
    rows = [(i, "a b c d", "early" if i % 2 else "late", "x") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("early", 2.0, 0.0), ("late", 0.0, 2.0)], "source string, start_weight double, end_weight double")
    where = {r.doc_id: r.uses[0].position for r in mixing.mixing_plan(docs, weights).collect()}
    early = [p for i, p in where.items() if i % 2]
    # With a weight that falls to zero, half way through three quarters of the words are used.
    assert abs(sum(p < 0.5 for p in early) / len(early) - 0.75) < 0.02


def test_packing_is_a_round_trip(spark):
    rows = made_up(300)
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), (64, 128, 512), block_words=5000).collect()
    parts = {}
    for r in packed:
        words = sum(len(t.encode().split()) for t in r.texts)
        assert r.n_words == words <= r.capacity and r.capacity in (64, 128, 512)
        assert r.capacity == 64 or words > r.capacity // (2 if r.capacity == 128 else 4)
        for i, k, t in zip(r.doc_ids, r.pieces, r.texts):
            parts[i, k] = t
    assert len({r.sequence_id for r in packed}) == len(packed)
    for i, text, *_ in rows:
        assert "".join(parts[j] for j in sorted(parts) if j[0] == i) == (text or "")
    assert sum(r.n_words for r in packed) / sum(r.capacity for r in packed) > 0.97


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    weights = mixing.cycling_weights(none, [(1.0, 1.0)])
    for df in (exact_dedup.exact_groups(none), exact_dedup.drop_copies(none), quality_rules.quality_rules(none),
               mixing.mixing_plan(none, weights), packing.pack_documents(none)):
        assert df.count() == 0


def test_packing_keeps_large_ids_beside_missing_ones(spark):
    rows = [(2**60 + 1, "a b c", "s", "x"), (None, "d e", "s", "x"), (None, None, None, None), (5, "f", "s", "x"), (5, "f", "s", "x")]
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((i or 0 for r in packed for i in r.doc_ids)) == [0, 0, 5, 5, 2**60 + 1]


def test_texts_without_spaces_are_dealt_to_many_blocks(spark):
    rows = [(i, "語" * 3000, "s", "x") for i in range(200)]
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), block_words=20_000).collect()
    assert len({r.sequence_id >> 32 for r in packed}) > 5


def test_columns_of_any_name_come_back_unchanged(spark):
    extra = ["_key", "_id", "_lines", "_size", "_text_sha256", "_keep_id", "_kept", "_uses", "_words", "c0", "row"]
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(i, f"{text} {i} " + " ".join(f"x{i}{j}" for j in range(60)), "s", *[f"{c}{i}" for c in extra]) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *extra])
    weights = mixing.cycling_weights(docs, [(1.0, 1.0)])
    for left in (quality_rules.clean_documents(docs), exact_dedup.drop_copies(docs), simhash.drop_near_copies(docs),
                 mixing.mix_documents(docs, weights)):
        assert left.columns == docs.columns
        assert sorted(map(tuple, left.collect())) == rows
