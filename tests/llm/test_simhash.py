import random

import numpy as np
import xxhash

from fleetlake.llm import simhash
from fleetlake.operators.components import connected_components


def plain_fingerprint(text):
    words = [w for w in text.translate({c: c + 32 for c in range(65, 91)}).replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(items, linked):
    root = {x: x for x in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in items}


def test_fingerprint_matches_its_definition():
    for text in ("", " \n", "One", "a b c", "A b c d É e", "x " * 50, "To be or not to be\tthat is\nthe question"):
        assert simhash.fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_every_near_pair_meets_at_an_anchor():
    rng = np.random.default_rng(1)
    for _ in range(300):
        x = int(rng.integers(0, 2**63))
        y = x
        for b in rng.choice(64, 4, replace=False):
            y ^= 1 << int(b)
        anchor, bits, home = simhash.anchors(np.array([x, y], np.uint64), 4)
        at_home = set(anchor[home & (bits == x)].tolist())
        assert at_home & set(anchor[~home & (bits == y)].tolist())


def test_groups_equal_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " ", "one", "One", "two words"]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    bits = {i: plain_fingerprint(t or "") for i, t, _ in rows}
    near = [(a, b) for a in bits for b in bits if a < b and (bits[a] ^ bits[b]).bit_count() <= 4]
    want = roots_of(bits, near)
    assert len(set(want.values())) < len(want) - 20
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == \
        {i: (f"{bits[i]:016x}", want[i]) for i in bits}


def test_crowded_anchors_are_split_without_losing_links(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(63)
    bits = {centre}
    while len(bits) < 400:
        bits.add((rng.choice(sorted(bits)) ^ 1 << rng.randrange(63)))
    near = simhash.near_links(spark.createDataFrame([(b,) for b in bits], "bits long"), 4, max_at_anchor=20)
    links = [tuple(r) for r in near.collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert set(roots_of(bits, links).values()) == {min(bits)}


def test_dense_groups_return_a_tree_not_all_pairs():
    rng = np.random.default_rng(2)
    flips = np.bitwise_or(np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64), np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64))
    nodes = np.unique(flips)
    links = np.concatenate(simhash.near_pairs(nodes, nodes, 4), axis=1)
    assert links.shape[1] <= 2 * len(nodes)
    assert len(set(roots_of(nodes.tolist(), links.T.tolist()).values())) == 1


def test_odd_rows_have_defined_results(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (5, None)],
                                 "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.component_id) for r in simhash.simhash_groups(docs).collect())
    assert rows == [(0, 3), (3, 3), (3, 3), (5, 5)]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_different_texts_under_one_id_stay(spark):
    text = lambda k: " ".join(f"{k}{j}" for j in range(60))
    rows = [(1, text("a")), (1, text("b")), (1, text("b")), (2, text("a")), (3, text("c")), (None, text("c")), (None, text("d"))]
    left = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in left) == [(0, "c"), (0, "d"), (1, "a"), (1, "b"), (3, "c")]
