import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import queries
from fleetlake.llm.merkle import fold_proof, merkle_manifest, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes, fanout):
    """The root over ``nodes`` and for each of them its siblings, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            start = i - i % fanout
            proof.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + fanout])))
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], proofs


def expected(rows, fanout=3):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([leaf(r) for r in trees[s]], fanout) for s in names}
    root, last = climb([tops[s][0] for s in names], fanout)
    return sorted(((r[0], leaf(r), tops[s][0], root, proof + last[k]) for k, s in enumerate(names)
                   for r, proof in zip(trees[s], tops[s][1])), key=str)


def made_up(n, seed=2):
    rng = random.Random(seed)
    return [(i, rng.choice(["a", "a", "a", "é", "", None, f"s{i % 7}"]), None, rng.choice([None, 3]),
             rng.choice([None, "", "line\nline", "x" * i])) for i in rng.sample(range(10 * n), n)]


@pytest.mark.parametrize("fanout, levels, n", [(3, 1, 200), (3, 8, 60), (2, 2, 100), (3, 1, 1)])
def test_proofs_match_trees_built_in_one_place(spark, fanout, levels, n):
    rows = made_up(n)
    if n > 1:
        rows += [rows[0], (None, None, None, None, None), (None, "a", "x", 1, "t")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle_manifest(docs, row_digest({c: F.col(c) for c in docs.columns}), fanout=fanout, levels=levels)
    assert got.where(fold_proof(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()
    found = sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in got.collect()), key=str)
    assert found == expected(rows, fanout)


def test_only_changed_texts_fail_their_proof(spark, tmp_path):
    rows = made_up(300)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    want = {r[0]: r for r in expected(rows)}
    texts = {r[0]: r[4] for r in rows}
    import zlib
    got = queries.dataset_manifest(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        _, own, subroot, root, proof = want[r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (own, subroot, root)
        assert r.proof_sha256 == digest(*[s for level in proof for s in level])
        damaged = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (texts[r.doc_id] or "")
        assert r.verified is not damaged and (r.folded_root == root) is not damaged


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle_manifest(docs, row_digest({"text": F.col("text")})).collect() == []
