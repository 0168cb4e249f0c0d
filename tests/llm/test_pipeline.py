"""The whole text pipeline on invented documents with planted copies."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_pipeline_drops_copies_and_keeps_the_rest_whole(spark, tmp_path):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(4000)]
    clean = {i: " ".join(rng.choice(words) for _ in range(rng.randint(150, 400))) for i in range(200)}
    texts = dict(clean)
    near, exact = {}, {}
    for k in range(60):
        original = clean[k].split()
        original[rng.randrange(len(original))] = "changed"
        near[1000 + k], exact[2000 + k] = " ".join(original), clean[k].replace(" ", "  ", 3)
    texts |= near | exact | {3000: "too short", 3001: "", 3002: None}
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    pieces = {}
    for r in sequences:
        assert r.n_words <= r.capacity
        for i, k, text in zip(r.doc_ids, r.pieces, r.texts):
            pieces.setdefault(i, {})[k] = text
    kept = {i: "".join(text for _, text in sorted(p.items())) for i, p in pieces.items()}
    assert all(kept[i] == texts[i] for i in kept)
    assert not kept.keys() & {3000, 3001, 3002} and not kept.keys() & exact.keys()
    # Four bits are a narrow limit: a changed word moves more bits of some short texts.
    assert len(kept.keys() & near.keys()) < 0.5 * len(near)
    used = {s: sum(len(t.split()) for r in sequences for i, t in zip(r.doc_ids, r.texts) if "ab"[i % 2] == s) for s in "ab"}
    assert 2 < used["a"] / used["b"] < 3.2  # weights 5 and 2
    assert len(kept.keys() & clean.keys()) > 0.4 * len(clean)
