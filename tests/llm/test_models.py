import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fleetlake.llm import lm_scoring, quality_classifier, toxicity

SCHEMA = "doc_id long, text string, score double"


def prose(rng, n):
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "len", "du", "ka"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_words_within_one_edit():
    terms = ["morons", "clown", "scum", "abcd*"]
    lexicon = toxicity.Lexicon(terms)
    rng = random.Random(2)
    words = {t.rstrip("*")[:n] for t in terms for n in range(1, 9)}
    for _ in range(3000):
        w = list(rng.choice(["morons", "clown", "scum", "abcd", "clowns"]))
        for _ in range(rng.randint(0, 2)):
            i = rng.randrange(len(w) + 1)
            w[i:i + rng.randint(0, 1)] = rng.choice(["", "a", "n", "s", "m"])
        words.add("".join(w))
    for w in words - {""}:
        want = "exact" if w in terms[:3] or w.startswith("abcd") else \
            "near" if any(len(t) >= 5 and w[0] == t[0] and edits(w, t) == 1 for t in terms[:2]) else ""
        assert lexicon.match(w) == want, w


def test_toxic_documents_of_a_held_out_half(spark):
    rng = random.Random(3)
    rude = ["grolk", "fnarsh", "brevik"]  # invented insults
    rows, labels = [(0, None, None), (1, "", None)], []
    for i in range(2, 500):
        toxic = i % 5 == 0
        words = prose(rng, 40).split()
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(rude))
        rows.append((i, " ".join(words), None))
        labels.append((i, int(toxic)))
    rows += [(1000, prose(rng, 20) + " grolkk " + prose(rng, 5), None), (None, "what a Grolk!", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame([x for x in labels if x[0] < 250], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, known).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == bool(t) for i, t in labels if i >= 250)
    assert got[None] > 0.5 > got[0] and got[1000] > got[2]
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, known.limit(0)).collect())


def test_misspelled_forms_of_a_stem_are_found(spark):
    rng = random.Random(4)
    # Invented insults: the more forms there are, the more a common beginning explains.
    rows = [(i % 3 == 0, prose(rng, 30) + (" " + ["grolk", "grolks", "grolkish"][i // 3 % 3] if i % 3 == 0 else "")) for i in range(180)]
    model = toxicity.fit(spark.createDataFrame([(int(t), x) for t, x in rows], "toxic int, text string"))
    assert "grolk*" in model.terms
    seen = toxicity.Evidence(model.terms, model.harmless)
    assert [seen.of(w.encode()) for w in ("groolk", "grollks", "grolkers")] == [{"near": "groolk"}, {"near": "grollks"}, {"exact": "grolkers"}]
    assert not seen.of(b"grand")


def test_common_words_do_not_push_out_toxic_ones(spark):
    rng = random.Random(7)
    common = " ".join({"".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(5000)})
    # The invented insult stands in fewer toxic texts than 25,000 harmless words and beginnings do.
    rows = [(int(i < 30), common + (" grolk" if i < 20 else "")) for i in range(90)]
    assert "grolk" in toxicity.fit(spark.createDataFrame(rows, "toxic int, text string")).terms


def test_quotation_weighs_differently():
    seen = toxicity.Evidence(["grolk"])
    assert seen.of(b"you grolk, go") == {"exact": "grolk"}
    assert seen.of("she said grolk to him".encode()) == {"exact told": "grolk"}
    assert seen.of(b'the word "grolk" is old') == {"exact told": "grolk"}


def test_quality_of_a_held_out_half(spark):
    rng = random.Random(5)
    rows, labels = [(0, None, None), (1, "", None)], []
    for i in range(2, 400):
        text, kind = prose(rng, rng.randint(20, 200)), i % 4
        if kind == 0:
            text = rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", "*** "), " ".join(f"{w} {w} {w}" for w in text.split())])
        rows.append((i, text, None))
        labels.append((i, int(kind > 0)))
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame([x for x in labels if x[0] < 200], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality_classifier.classify_quality(docs, known).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.7) == bool(q) for i, q in labels if i >= 200]
    assert sum(right) >= 0.98 * len(right)
    assert {r.score for r in quality_classifier.classify_quality(docs, known.limit(0)).collect()} == {0.5}


def test_texts_are_scored_by_model_and_by_counts(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "MOST_FREQUENT", 60)  # so that words are joined, too
    rng = random.Random(6)
    follows = {w: rng.sample(range(40), 3) for w in range(40)}
    rows = [(0, None, None), (1, " ", None), (2, "Never seen", None)]
    for i in range(3, 600):
        w, words = rng.randrange(40), []
        for _ in range(rng.randint(5, 60)):
            w = rng.choice(follows[w])
            words.append(f"W{w}" if rng.random() < 0.95 else f"rare{rng.randrange(500)}")
        rows.append((i, " ".join(words), None))
    rows += [(700, rows[5][1], None), (None, "W1 W2", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = lm_scoring.score_texts(docs, F.coalesce(F.col("doc_id") % 5 != 2, F.lit(False))).collect()
    assert len(got) == len(rows)
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t, _ in rows}
    seen = Counter(w for i, t in tokens.items() if i is not None and i % 5 != 2 for w in t)
    n, v = sum(seen.values()), len(seen)
    gain = 0
    for r in got:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own), rel_tol=1e-9)
        assert r.score < 0
        gain += (r.score - r.base_score) if r.doc_id and r.doc_id % 5 == 2 else 0
    assert gain > 0
    assert lm_scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert lm_scoring.score_texts(docs, F.lit(False)).count() == len(rows)


def test_probabilities_of_all_words_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "OWN", 5)  # so that most words share a class
    monkeypatch.setattr(lm_scoring, "SHARED", 3)
    monkeypatch.setattr(lm_scoring, "MOST_FREQUENT", 20)
    rng = random.Random(9)
    docs = spark.createDataFrame([(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(30)), None) for i in range(90)], SCHEMA)
    counts, words = lm_scoring.count_vocabulary(docs, "text")
    model = lm_scoring.fit(docs, "doc_id", "text", words)
    second, first, sums, inside, totals = model.tables(words.codes)
    read, code = words.reader(), words.coder()
    seen = {r.word: r["count"] for r in counts.collect()}
    assert words.codes.shape[1] > 1 and math.isclose(
        words.codes.sum() - 0.5 * words.codes.size, sum(sorted(seen.values())[:-5]) + 0.5 * (len(seen) - 5))
    for a, b in (("w1", "w2"), ("w33", "new"), ("w50", "w41")):
        (ca, cb), (_, mb) = code(read(f"{a} {b}".encode())[1][:2])
        chance = np.exp(second[ca] + first[cb] - sums[ca, cb])
        assert math.isclose(chance.sum(), 1, rel_tol=1e-4)
        total = chance[:words.own].sum()
        for w, n in seen.items():
            [c], [m] = (x[-1:] for x in code(read(w.encode())[1][:1] if w != "\n" else read(b"")[1]))
            if c >= words.own:
                total += chance[c] * (n + 0.5) * np.exp(inside[mb, m] - totals[mb, c - words.own])
        # One unseen word in every code.
        unseen = 0.5 * np.exp(inside[mb][None, :] - totals[mb][:, None]).sum(1)
        assert math.isclose(total + (chance[words.own:] * unseen).sum(), 1, rel_tol=1e-4)


def test_rare_words_count_by_place_and_files_do_not_matter(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "OWN", 20)
    monkeypatch.setattr(lm_scoring, "PART_TOKENS", 2000)
    rng = random.Random(10)
    # Every rare word has a follower of its own.
    pairs = [(f"left{i}", f"right{i}") for i in range(40)]
    rows = [(i, " ".join(w for _ in range(12) for w in (*rng.choice(pairs), f"w{rng.randrange(20)}")), None) for i in range(800)]
    rows += [(1000, "w1 left3 right3 w2 left5 right5", None), (1001, "w1 left3 right5 w2 left5 right3", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = ({r.doc_id: r.score for r in lm_scoring.score_texts(d, F.col("doc_id") < 1000).collect()}
                    for d in (docs.repartition(7), docs.coalesce(1).orderBy(F.desc("doc_id"))))
    assert all(math.isclose(first[i], again[i], rel_tol=1e-5) for i in first)
    assert first[1000] > first[1001] + 0.1


def test_classifiers_ignore_other_columns(spark):
    rows = [(i, f"w{i} rude{i % 2} text", "a", "b", "c") for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "_id", "_label", "_text"])
    known = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, y int")
    for score in (quality_classifier.classify_quality, toxicity.score_toxicity):
        assert score(docs, known, "y").count() == len(rows)
