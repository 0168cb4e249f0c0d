"""Toxic documents by a learnt lexicon that tolerates misspelling.

The lexicon is learnt from labelled documents: words, and beginnings of
words, that toxic documents have and others lack.  It is kept as a trie.  A
Levenshtein automaton walks the trie and a document's word at once, so that a
word one edit away from a longer term is found without trying every term.
The text around a match tells quotation or report from abuse.  Each kind of
evidence weighs as much as it proved right among the labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.documents import bounded_sample, map_batches
from fleetlake.sources.staging import stage

WORDS = re.compile(r"[^\W\d_]+")
#: Words that report what someone else said.
REPORTING = re.compile(r"\b(said|says|called|calls|wrote|quote[ds]?|saying)\b")
OPENING, CLOSING = re.compile("[\"“«„]"), re.compile("[\"”»“]")
WINDOW = 60  # characters on either side of a match
STEMS = range(4, 9)  # lengths of word beginnings that may become terms
FUZZY_FROM = 5  # terms of so many letters may have one wrong


class Lexicon:
    """A trie of terms with the automaton that finds words within one edit.

    A term that ends in ``*`` accepts every word that begins with it.  The first
    letter must be right.  States are sets of trie nodes with the edits spent;
    each is worked out once, when a word first leads to it.
    """

    def __init__(self, terms: list[str]) -> None:
        self.nodes: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}  # node to the edits its term allows
        self.open: set[int] = set()
        for term in terms:
            at = 0
            for letter in term.rstrip("*"):
                at = self.nodes[at].setdefault(letter, len(self.nodes))
                if at == len(self.nodes):
                    self.nodes.append({})
            if term.endswith("*"):
                self.open.add(at)
            else:
                self.ends[at] = int(len(term) >= FUZZY_FROM)
        self.states: dict[frozenset, int] = {frozenset(): 0, frozenset({(0, 0)}): 1}
        self.sets = [frozenset(), frozenset({(0, 0)})]
        self.steps: list[dict[str, int]] = [{}, {}]
        self.found: list[str] = ["", ""]

    def _step(self, state: int, letter: str) -> int:
        to = set()
        for node, edits in self.sets[state]:
            if letter in self.nodes[node]:
                to.add((self.nodes[node][letter], edits))
            if node and not edits:
                to.add((node, 1))  # one letter too many
                to |= {(child, 1) for child in self.nodes[node].values()}  # a wrong letter
        to |= {(child, 1) for node, edits in to if not edits for child in self.nodes[node].values()}  # one missing
        to = frozenset((node, edits) for node, edits in to if not edits or (node, 0) not in to)
        if to not in self.states:
            self.states[to] = len(self.sets)
            self.sets.append(to)
            self.steps.append({})
            exact = any(not edits and (node in self.ends or node in self.open) for node, edits in to)
            self.found.append("exact" if exact else "near" if any(self.ends.get(node, -1) >= edits for node, edits in to) else "")
        self.steps[state][letter] = self.states[to]
        return self.states[to]

    def match(self, word: str) -> str:
        """``exact``, ``near`` or nothing."""
        state, steps = 1, self.steps
        for letter in word:
            after = steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if not state:
                return ""
            if self.open and any(not edits and node in self.open for node, edits in self.sets[state]):
                return "exact"
        return self.found[state]


class Evidence:
    """Finds the kinds of evidence in a text."""

    def __init__(self, terms: list[str], harmless: frozenset[str] = frozenset()) -> None:
        self.lexicon, self.harmless, self.known = Lexicon(terms), harmless, {}

    def of(self, text: bytes) -> dict[str, str]:
        """Kind of evidence to a word that gives it."""
        lower = text.decode("utf-8", "replace").lower()
        found = {}
        for word in set(WORDS.findall(lower)):
            kind = self.known.get(word)
            if kind is None:
                kind = "" if word in self.harmless else self.lexicon.match(word)
                if len(self.known) > 200_000:
                    self.known.clear()
                self.known[word] = kind
            if kind:
                for m in re.finditer(rf"(?<![^\W\d_]){word}(?![^\W\d_])", lower):
                    before, after = lower[max(0, m.start() - WINDOW):m.start()], lower[m.end():m.end() + WINDOW]
                    told = REPORTING.search(before) or OPENING.search(before) and CLOSING.search(after)
                    found[f"{kind} told" if told else kind] = word
        return found


def _terms_of(text: bytes) -> set[str]:
    words = set(WORDS.findall(text.decode("utf-8", "replace").lower()))
    return {w for w in words if len(w) > 2} | {f"{w[:n]}*" for w in words for n in STEMS if len(w) >= n}


def least_texts(n_terms: int, share: float) -> int:
    """So many toxic texts a term needs that chance hardly gives one of ``n_terms`` as many and no clean text."""
    return math.ceil(math.log(20 * max(1, n_terms)) / -math.log(min(max(share, 1e-6), 0.75)))


def choose_terms(texts_with: dict[str, set[int]], least: float) -> list[str]:
    """Pick terms of at least ``least`` toxic texts that explain texts not yet well explained by others.

    A text counts half as much with every term found in it, which leaves out
    words that merely come along in copies of a few texts.
    """
    weight = defaultdict(lambda: 1.0)
    chosen: list[str] = []
    left = {t: d for t, d in texts_with.items() if len(d) >= least}
    while left:
        gain = {t: sum(weight[i] for i in d) for t, d in left.items()}
        best = max(left, key=lambda t: (gain[t], not t.endswith("*"), len(t), t))
        if gain[best] < least / 4:
            break
        chosen.append(best)
        for i in left.pop(best):
            weight[i] /= 2
        stem = best.rstrip("*")
        left = {t: d for t, d in left.items() if gain[t] >= least / 4 and not (best.endswith("*") and t.startswith(stem))
                and not (t.endswith("*") and stem.startswith(t.rstrip("*")))}
    return chosen


def words_under(stems: list[str], terms: Iterable[str]) -> list[str]:
    """The whole words among ``terms`` that begin with one of the stems.

    A stem takes no misspelling, since one letter off a beginning fits too many
    words; the words it stands for do.
    """
    known = set(stems)
    return sorted(t for t in terms if not t.endswith("*") and any(f"{t[:n]}*" in known for n in STEMS))


class Toxicity(NamedTuple):
    terms: list[str]
    harmless: frozenset[str]
    weights: dict[str, float]
    otherwise: float


def fit(sample: DataFrame, precision: float = 0.9) -> Toxicity:
    """Learn lexicon and weights from a bounded sample with ``id``, ``toxic`` and ``text``."""
    toxic = sample.where("toxic = 1")
    each = lambda: lambda texts: [[list(_terms_of(t)) for t in texts]]
    often = stage(map_batches(sample, {"toxic": "toxic"}, "text", each, "terms array<string>").select("toxic", F.explode("terms").alias("term"))
                  .groupBy("term").agg(F.sum("toxic").alias("n"), F.count("*").alias("all")).where("n > 1"), "toxic-terms")
    telling = {r.term for r in often.where(F.col("n") >= F.col("all") * F.lit(precision)).select("term").collect()}
    texts_with = defaultdict(set)
    held = map_batches(toxic, {}, "text", lambda: lambda texts: [[list(_terms_of(t) & telling) for t in texts]], "terms array<string>")
    n_toxic = 0
    for n_toxic, row in enumerate(held.toLocalIterator(), 1):
        for term in row.terms:
            texts_with[term].add(n_toxic)
    terms = choose_terms(texts_with, least_texts(often.count(), n_toxic / max(1, sample.count())))
    terms += words_under(terms, texts_with)

    def evidence(harmless: frozenset[str]) -> list[tuple[int, dict[str, str]]]:
        def make():
            seen = Evidence(terms, harmless)
            return lambda texts: [[list(seen.of(t).items()) for t in texts]]
        found = map_batches(sample, {"toxic": "toxic"}, "text", make, "found array<struct<kind: string, word: string>>")
        return [(r.toxic, dict(map(tuple, r.found))) for r in found.toLocalIterator()]

    by_word = Counter((found[k], toxic) for toxic, found in evidence(frozenset()) for k in found if k.startswith("near"))
    harmless = frozenset(w for w, toxic in by_word if not toxic and by_word[w, 0] >= by_word[w, 1])
    seen = Counter((max(found, default="none", key=RANK.index), toxic) for toxic, found in evidence(harmless))
    share = lambda kind, prior: (seen[kind, 1] + 4 * prior) / (seen[kind, 1] + seen[kind, 0] + 4)
    return Toxicity(terms, harmless, {k: share(k, p) for k, p in zip(RANK[1:], (0.2, 0.6, 0.4, 0.9))}, share("none", 0.1))


#: Kinds of evidence from weak to strong.
RANK = ["none", "near told", "near", "exact told", "exact"]


def score_toxicity(docs: DataFrame, labelled: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", max_labelled: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic likelier) for every row.

    ``labelled`` has id and label; at most ``max_labelled`` of its rows, chosen
    by hash, are learnt from.  Only texts enter a score.  A NULL text counts as
    empty; repeated rows get the same score; without labels nothing is known
    to be toxic and every score is low.  An empty table gives no rows.
    """
    known = bounded_sample(labelled.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("int").alias("_label")),
                           max_labelled, id_col).withColumnRenamed(id_col, "_id")
    docs = docs.select(id_col, text_col)  # other columns may have any name
    sample = stage(docs.join(F.broadcast(known), docs[id_col] == known["_id"])
                   .select(F.col("_label").alias("toxic"), F.col(text_col).alias("text")), "toxicity-sample")
    model = fit(sample)

    def make():
        seen = Evidence(model.terms, model.harmless)
        return lambda texts: [[max([model.otherwise, *(model.weights[k] for k in seen.of(t))]) for t in texts]]

    return map_batches(docs, {"doc_id": id_col}, text_col, make, "score double")
