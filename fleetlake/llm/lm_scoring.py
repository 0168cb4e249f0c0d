"""Log probabilities of texts under a log-bilinear neural language model.

The next word is given by the vectors of the two words before it, in two
steps: first its class, then the word among those of its class.  The most
frequent words are classes of their own.  Every other word has a code of two
parts, a class and a member number, taken from its hash; each part has a
vector of its own.  So every word of any vocabulary has vectors, as context and
as next word, while the tables of vectors stay small.  Words that share both
parts are told apart by their counts; the more words there are, the more
member numbers are in use.

Scores are sums of products of vectors.  The sums that make probabilities add
up to one, over the whole vocabulary, are therefore matrix products: of the two
context words for classes, and of the word before and the counts of each code
for members.

The model is trained in numpy with noise-contrastive estimation, in rounds:
texts are dealt by hash to rounds and parts of even size, each part of a round
starts from the same values, and their results are averaged for the next round.
How the table's files are cut plays no role.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.documents import lower_ascii, map_batches, one_spaced, whole_text
from fleetlake.sources.staging import stage

END = "\n"  # cannot be a word
OWN = 768  # most frequent words, each a class of its own
SHARED = 256  # classes of all other words
MOST_MEMBERS = 1024  # member numbers in a shared class
SIZE = 16  # of a vector
NOISE = 32  # noise words that a batch shares
BATCH = 4096
ROUNDS = 3
PART_TOKENS = 2_000_000  # that one part of a round learns from, about
COLUMNS = 64  # of the table that averages models
#: So many words at most go to every task with their counts; the others are joined.
MOST_FREQUENT = 131_072


class Vocabulary(NamedTuple):
    """Frequent words from the most frequent on, with counts; totals over all words; how many
    words are classes of their own; and the smoothed count of each code (class by member) over all others."""

    words: list[str]
    counts: np.ndarray
    tokens: int
    distinct: int
    own: int
    codes: np.ndarray

    def reader(self) -> Callable[[bytes], tuple[list[bytes], np.ndarray]]:
        """A function from a text to its words and end, and their numbers (if not frequent: -1 - hash)."""
        number = Numbers((w.encode(), i) for i, w in enumerate(self.words))

        def read(text: bytes) -> tuple[list[bytes], np.ndarray]:
            words = [*text.lower().split(), END.encode()]
            return words, np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        return read

    def coder(self) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """A function from numbers to classes and members; words that are their own class come after
        all member numbers, so that each is a context of its own there, too."""
        own, (shared, members) = self.own, self.codes.shape
        hashes = np.array([zlib.crc32(w.encode()) for w in self.words], np.int64)
        classes = np.append(np.arange(own), own + hashes[own:] % shared)
        numbers = np.append(members + np.arange(own), hashes[own:] // shared % members)

        def code(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if not len(classes):
                return own + (-1 - words) % shared, (-1 - words) // shared % members
            known = words >= 0
            return (np.where(known, classes.take(words, mode="clip"), own + (-1 - words) % shared),
                    np.where(known, numbers.take(words, mode="clip"), (-1 - words) // shared % members))
        return code


class Numbers(dict):
    """Numbers of frequent words; any other word gives -1 - its hash."""

    def __missing__(self, word: bytes) -> int:
        return -1 - zlib.crc32(word)


class Step(NamedTuple):
    """Vectors of each context word and of the outcome, and the outcome's bias."""

    contexts: list[np.ndarray]
    target: np.ndarray
    bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [*self.contexts, self.target, self.bias[:, None]]


class Model(NamedTuple):
    """The class given the words before last and last, and the member given the last word."""

    classes: Step
    members: Step

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for step in self for a in step.arrays()])

    def filled(self, values: np.ndarray) -> Model:
        """A model of the same shapes with other values."""
        parts, at = [], 0
        for step in self:
            arrays = []
            for a in step.arrays():
                arrays.append(values[at:at + a.size].reshape(a.shape).astype(np.float32))
                at += a.size
            parts.append(Step(arrays[:-2], arrays[-2], arrays[-1][:, 0]))
        return Model(*parts)

    def tables(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scores of classes by each context word and the log of each context's sum; scores of
        members by the last word and the log of its sum over each shared class."""
        (second, first), target, bias = self.classes
        second, first = second @ target.T, first @ target.T + bias
        (last,), member, lean = self.members
        inside = last @ member.T + lean
        return (second, first, np.log(np.exp(second) @ np.exp(first).T),
                inside, np.log(np.exp(inside) @ codes.T.astype(np.float32)))


def start_model(vocabulary: Vocabulary) -> Model:
    rng = np.random.default_rng(0)
    own, members = vocabulary.own, vocabulary.codes.shape[1]
    share = np.append(vocabulary.counts[:own] + 0.5, vocabulary.codes.sum(1))

    def vectors(n: int) -> np.ndarray:
        return rng.normal(0, 0.1, (n, SIZE)).astype(np.float32)

    n = len(share)
    return Model(Step([vectors(n), vectors(n)], vectors(n), np.log(share / share.sum()).astype(np.float32)),
                 Step([vectors(members + own)], vectors(members), np.zeros(members, np.float32)))


def before(codes: np.ndarray, end: int, steps: int) -> np.ndarray:
    """For each word of a text the code of the word so many steps before; ends come first."""
    return np.concatenate([np.full(steps, end), codes])[:len(codes)]


def add_up(index: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum the rows that share an index."""
    return np.stack([np.bincount(index, column, n) for column in rows.T], axis=1)


def train(step: Step, contexts: list[np.ndarray], target: np.ndarray, speed: list[np.ndarray],
          rng: np.random.Generator, noise: np.ndarray, given: np.ndarray, prior: np.ndarray, rate: float = 0.1) -> None:
    """Tell real outcomes from noise, one batch after the other, in place.

    ``prior`` is the log of each outcome's chance without any context, by the
    row that ``given`` names.
    """
    odds = (prior - np.log(noise * NOISE)).astype(np.float32)
    cumulative, n = np.cumsum(noise), len(noise)
    for i in range(0, len(target), BATCH):
        at, w, g = [c[i:i + BATCH] for c in contexts], target[i:i + BATCH], given[i:i + BATCH]
        z = np.minimum(np.searchsorted(cumulative, rng.random(NOISE)), n - 1)
        context = sum(v.take(a, 0) for v, a in zip(step.contexts, at))
        wanted, unwanted = step.target.take(w, 0), step.target[z]
        real = np.einsum("ij,ij->i", context, wanted) + step.bias.take(w) + odds[g, w]
        false = context @ unwanted.T + step.bias[z] + odds[:, z].take(g, 0)
        real, false = 1 / (1 + np.exp(real)), -1 / (1 + np.exp(-false))
        on_context = real[:, None] * wanted + false @ unwanted
        on_target = add_up(w, real[:, None] * context, n)
        np.add.at(on_target, z, false.T @ context)
        on_bias = np.bincount(w, real, n) + np.bincount(z, false.sum(0), n)
        changes = [*(add_up(a, on_context, len(v)) for v, a in zip(step.contexts, at)), on_target, on_bias]
        for values, seen, change in zip([*step.contexts, step.target, step.bias], speed, changes):  # adaptive steps
            change = (change / len(w)).astype(np.float32)
            seen += change * change
            values += rate * change / np.sqrt(seen + 1e-8)


def count_vocabulary(training: DataFrame, text_col: str) -> tuple[DataFrame, Vocabulary]:
    """Counts of all words of all training texts, and the frequent ones."""
    spaced = F.concat(F.trim(one_spaced(lower_ascii(whole_text(text_col)))), F.lit(f" {END}"))
    counts = stage(training.select(F.explode(F.split(spaced, " ")).alias("word")).where("word <> ''")
                   .groupBy("word").count(), "word-counts")
    # Counts in steps of a quarter octave: few groups, whatever the corpus.
    step = F.floor(F.log2("count") * 4)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.sum("count").alias("tokens")).collect()
    least, taken = None, 0
    for row in sorted(steps, key=lambda r: -r.step):
        taken += row.n
        if taken > MOST_FREQUENT:
            break
        least = row.step
    frequent = (counts.where(step >= least) if least is not None else counts.limit(0)).toArrow().to_pydict()
    order = sorted(zip(frequent["count"], frequent["word"]), key=lambda x: (-x[0], x[1]))
    words, distinct = [w for _, w in order], sum(r.n for r in steps)
    members = 1
    while members < MOST_MEMBERS and members * 4 * SHARED < distinct:
        members *= 2
    # One unseen word in every code; words that are their own class are taken out again.
    codes = np.full((SHARED, members), 0.5)
    code = F.crc32(F.col("word").cast("binary")) % (SHARED * members)
    for row in counts.groupBy(code.alias("code")).agg(F.sum(F.col("count") + 0.5).alias("n")).toLocalIterator():
        codes[row.code % SHARED, row.code // SHARED] += row.n
    for n, word in order[:OWN]:
        code = zlib.crc32(word.encode()) % (SHARED * members)
        codes[code % SHARED, code // SHARED] -= n + 0.5
    return counts, Vocabulary(words, np.array([n for n, _ in order], np.int64), sum(r.tokens for r in steps), distinct,
                              min(OWN, len(words)), codes)


def fit(training: DataFrame, id_col: str, text_col: str, vocabulary: Vocabulary) -> Model:
    """Rounds of training: every part of a round starts from the average of the last one."""
    model = start_model(vocabulary)
    own, sizes = vocabulary.own, vocabulary.codes.sum(0)
    class_noise, member_noise = np.exp(model.classes.bias), (sizes / sizes.sum()).astype(np.float32)
    member_prior = np.log(vocabulary.codes / vocabulary.codes.sum(1, keepdims=True))
    parts = max(1, round(vocabulary.tokens / ROUNDS / PART_TOKENS))
    # The id takes part, so that copies of one text are dealt to many parts.
    texts = training.select(whole_text(text_col).cast("binary").alias("text"), F.xxhash64(id_col, text_col).alias("key"))
    texts = texts.withColumn("part", F.pmod("key", F.lit(ROUNDS * parts)).cast("int"))

    def run(batches: Iterator[pa.RecordBatch], start: Model) -> Iterator[pa.RecordBatch]:
        read, code = vocabulary.reader(), vocabulary.coder()
        end_class, end_member = (c[0] for c in code(read(b"")[1]))

        def learn(part: Iterator[bytes]) -> pa.RecordBatch:
            model, rng, seen, waiting, n = start.filled(start.flat()), np.random.default_rng(1), 0, [], 0
            speeds = [[np.zeros_like(a) for a in (*s.contexts, s.target, s.bias)] for s in model]

            def take() -> None:
                second, first, last, word, member = (np.concatenate(x) for x in zip(*waiting))
                mixed = rng.permutation(len(word))
                train(model.classes, [second[mixed], first[mixed]], word[mixed], speeds[0], rng, class_noise,
                      np.zeros(len(word), np.int64), np.zeros((1, len(class_noise))))
                mixed = mixed[word[mixed] >= own]
                train(model.members, [last[mixed]], member[mixed], speeds[1], rng, member_noise,
                      word[mixed] - own, member_prior)

            for text in part:
                classes, members = code(read(text)[1])
                waiting.append((before(classes, end_class, 2), before(classes, end_class, 1), before(members, end_member, 1), classes, members))
                n += len(classes)
                if n >= 16 * BATCH:
                    take()
                    seen, n = seen + n, 0
                    waiting.clear()
            if waiting:
                take()
            values = np.resize(model.flat().astype(float) * (seen + n), (rows, COLUMNS))
            return pa.RecordBatch.from_arrays([pa.array(np.arange(rows)), pa.array(np.full(rows, seen + n)), *map(pa.array, values.T)],
                                              names=["row", "seen", *names])

        dealt = (row for b in batches for row in zip(b.column("part").to_pylist(), b.column("text").to_pylist()))
        for _, part in groupby(dealt, key=lambda row: row[0]):
            yield learn(text for _, text in part)

    size = len(model.flat())
    rows, names = -(-size // COLUMNS), [f"v{i}" for i in range(COLUMNS)]
    schema = ", ".join(["row long", "seen long", *(f"{v} double" for v in names)])
    for turn in range(ROUNDS):
        dealt = (texts.where(F.col("part") % ROUNDS == turn).repartitionById(parts, F.floor(F.col("part") / ROUNDS).cast("int"))
                 .sortWithinPartitions("part", "key").select("part", "text"))
        learnt = (dealt.mapInArrow(lambda batches, start=model: run(batches, start), schema)
                  .groupBy("row").agg(*[(F.sum(v) / F.sum("seen")).alias(v) for v in names]).toPandas())
        if len(learnt):
            model = model.filled(learnt.sort_values("row")[names].to_numpy().ravel()[:size])
    return model


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its log10 probability.

    ``training`` says which rows are learnt from.  Tokens are the words of the
    text in lower case (A to Z) and one end.  Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under smoothed word frequencies alone) and ``score`` (under the
    model).  A NULL text counts as empty and has only its end.  Repeated rows
    each get the same score.  Without training texts every word is unknown.
    An empty table gives no rows.
    """
    counts, vocabulary = count_vocabulary(docs.where(training), text_col)
    model = fit(docs.where(training), id_col, text_col, vocabulary)
    own = vocabulary.own
    share = np.log10(vocabulary.counts + 0.5)

    def make():
        read, code = vocabulary.reader(), vocabulary.coder()
        by_second, by_first, sums, inside, totals = model.tables(vocabulary.codes)
        end_class, end_member = (c[0] for c in code(read(b"")[1]))

        def score(texts: list[bytes]) -> list[list]:
            out = []
            for text in texts:
                words, numbers = read(text)
                known = numbers >= 0
                classes, members = code(numbers)
                a, b = before(classes, end_class, 2), before(classes, end_class, 1)
                chance = (by_second[a, classes] + by_first[b, classes] - sums[a, b]).sum(dtype=float)
                among = classes >= own  # words that share their class with others
                last, member = before(members, end_member, 1)[among], members[among]
                chance += (inside[last, member] - totals[last, classes[among] - own]).sum(dtype=float)
                counted = share[numbers[known & among]].sum()  # the others' counts are joined
                rare = Counter(words[i].decode("utf-8", "replace") for i in np.flatnonzero(~known))
                out.append((len(words), int(known.sum()), float(share[numbers[known]].sum()),
                            float(chance / np.log(10) + counted), [{"word": w, "n": n} for w, n in rare.items()]))
            return list(zip(*out))
        return score

    read = stage(map_batches(docs.withColumn("_key", F.xxhash64(whole_text(text_col))), {"doc_id": id_col, "text_key": "_key"}, text_col, make,
                             "n_tokens long, n_frequent long, frequent double, modelled double, "
                             "rare array<struct<word: string, n: int>>"), "read-texts")
    # Words that are not frequent have few tokens each, so this join has no hot key.
    rare = (read.select("text_key", "rare").where(F.size("rare") > 0).dropDuplicates(["text_key"])
            .select("text_key", F.inline("rare")).join(counts, "word", "left")
            .groupBy("text_key").agg(F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("n_rare"),
                                     F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("share")))
    share_of_rare = F.coalesce("share", F.lit(0.0))
    every = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    return read.join(rare, "text_key", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("frequent") + share_of_rare - F.col("n_tokens") * F.lit(every)).alias("base_score"),
        (F.col("modelled") + share_of_rare).alias("score"))
