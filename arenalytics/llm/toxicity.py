"""Toxic spans by a linear-chain conditional random field, and the document scores that follow from them.

Only documents carry labels, so token labels are derived: words found in many
contexts of toxic documents and hardly in others are offensive there. The field
learns a weight for each such word and for staying in or out of a span. The
evidence of a document's words adds up, and labelled documents tell how much of
it makes a document toxic: one word that clean texts also have does not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arenalytics.llm import batches, documents, sampling
from arenalytics.llm.narrowing import split_by_slot

#: Labelled documents that the field is fitted on, the words it knows at most (a bound on its memory, beyond the size of
#: any language's stock of insults), and the windows it learns from.
SAMPLE, WORDS, WINDOWS = 20_000, 1 << 18, 8_000

#: Toxic texts that an offensive word occurs in at least, and its least likelihood ratio statistic (chance: 1 in 10,000).
LEAST_TEXTS, SIGNIFICANT = 4, 15.1

#: How far before a word its context is, so that a fixed phrase around the word doesn't matter.
BEYOND_PHRASE = 5

#: Evidence beyond this adds nothing to a document's score.
MOST_EVIDENCE = 25.0

#: Words on either side of the middle of a window.
REACH = 10

#: From this score on a document counts as toxic.
TOXIC = 0.3

#: Bytes as words see them: lower case, and a space for every ASCII character that is no letter or digit.
PLAIN = bytes(b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def toxic_words(rows: DataFrame) -> DataFrame:
    """Each ``word`` of toxic rows of ``text`` with ``toxic``, the number of texts with it, stored; and for a null word that of all texts.

    If a word follows fewer distinct words, some way before it, than it has texts,
    their number counts: neither many copies of one text nor a long text with many
    repeats make a word offensive.
    """

    def contexts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[bytes | None, bytes]] = Counter()
        for part in batches.pieces(parts, "text"):
            for text in batches.raw_texts(part.column("text")):
                words = text.translate(PLAIN).split()
                found.update({word: (word, words[(i - BEYOND_PHRASE) % len(words)]) for i, word in enumerate(words)}.values())
                found[None, b""] += 1
        words, before = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(before, pa.binary()), pa.array(found.values(), pa.int64())],
                                         ["word", "before", "texts"])

    texts = F.sum("texts")
    toxic = F.when(F.col("word").isNull(), texts).otherwise(F.least(F.count_distinct("before"), texts))
    return documents.stored(rows.mapInArrow(contexts, "word binary, before binary, texts long").groupBy("word").agg(toxic.alias("toxic"))
                            .where(F.col("word").isNull() | (F.col("toxic") >= LEAST_TEXTS)), "toxic-words")


def texts_with(words: list[bytes], texts: DataFrame, keys: DataFrame) -> DataFrame:
    """How many of the ``texts`` with these ``keys`` have each ``word``, as ``clean``; and for a null word the number of all of them.

    Only the numbers of a text's known words move to meet its key.
    """
    shared = texts.sparkSession.sparkContext.broadcast(words)
    kind = np.min_scalar_type(len(words))

    def known(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {word: i for i, word in enumerate(shared.value)}
        for part in batches.pieces(parts, "text"):
            found = (numbers.keys() & text.translate(PLAIN).split() for text in batches.raw_texts(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([np.array(sorted(map(numbers.get, own)), kind).tobytes() for own in found], pa.binary())], ["key", "found"])

    def add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, counts = 0, np.zeros(len(shared.value), np.int64)
        for part in parts:
            n += part.num_rows
            counts += np.bincount(np.frombuffer(b"".join(part.column("found").to_pylist()), kind), minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([None, *(shared.value[i] for i in held)], pa.binary()), pa.array([n, *counts[held]], pa.int64())],
                                         ["word", "clean"])

    numbered = texts.mapInArrow(known, StructType([texts.schema["key"], *StructType.fromDDL("found binary").fields]))
    return numbered.join(keys, "key").select("found").mapInArrow(add_up, "word binary, clean long").groupBy("word").agg(F.sum("clean").alias("clean"))


def offensive_words(texts: DataFrame, labelled: DataFrame, limit: int) -> tuple[dict[bytes, float], float]:
    """Words that mark toxic texts with their log odds, and the share of toxic texts among the labelled ones.

    Toxic texts are few, so they move to meet their labels. The words found there
    are then counted in the others, in blocks of about ``limit`` words.
    """

    def with_label(toxic: bool) -> tuple[DataFrame, DataFrame]:
        keys = labelled.where(F.col("toxic") == toxic).select("key")
        return split_by_slot(texts, F.xxhash64("key"), keys, F.xxhash64("key"))[0], keys

    likely, keys = with_label(True)
    found = toxic_words(likely.join(keys, "key").select("text"))
    total, words = found.where(F.col("word").isNull()), found.where(F.col("word").isNotNull())
    n_toxic = total.agg(F.sum("toxic")).first()[0]
    if not n_toxic:
        return {}, 0.0
    blocks = -(-words.count() // limit) or 1
    block = F.pmod(F.xxhash64("word"), F.lit(blocks))
    chosen, n_clean = [], 0
    for i in range(blocks):
        own = words.where(block == i)
        clean = documents.stored(texts_with([bytes(row.word) for row in own.select("word").collect()], *with_label(False)), "clean-words")
        n_clean = clean.where(F.col("word").isNull()).agg(F.sum("clean")).first()[0]
        if not n_clean:
            return {}, 0.0
        chosen.append(significant(own.join(clean, "word", "left").select("word", "toxic", F.coalesce("clean", F.lit(0)).alias("clean")), n_toxic, n_clean))
    best = reduce(DataFrame.unionAll, chosen).orderBy(F.desc("ratio"), "word").limit(limit)
    return {bytes(row.word): row.odds for row in best.collect()}, n_toxic / (n_toxic + n_clean)


def significant(counted: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """The words far more frequent in toxic texts than chance has it, with their log ``odds`` and likelihood ``ratio``."""
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    share = n_toxic / (n_toxic + n_clean)
    both = F.col("toxic") + F.col("clean")
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / (both * share))
                 + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0))
    return counted.withColumns({"odds": odds, "ratio": ratio}).where((F.col("odds") > np.log(20)) & (F.col("ratio") >= SIGNIFICANT))


@dataclass(frozen=True)
class Field:
    """Log weight of the toxic tag for each word and for any other word, log weights of the moves between tags, and
    how the evidence of a document turns into the log odds that it is toxic."""

    words: dict[bytes, int]
    tags: np.ndarray
    moves: np.ndarray
    base: float = 0.0
    slope: float = 1.0

    def score(self, chances: np.ndarray) -> float:
        """The chance that a document with these marginals is toxic."""
        evidence = min(MOST_EVIDENCE, float(-np.log1p(-np.minimum(chances, 0.9999)).sum()))
        return float(1 / (1 + np.exp(-self.base - self.slope * evidence)))

    def chances(self, places: list[int], found: list[int], length: int) -> np.ndarray:
        """The marginal probability of the toxic tag at the given places of a text of ``length`` words.

        A run of other words has the same weights throughout, so the recursion
        passes it by a power of one matrix.
        """
        other = np.exp(self.moves + [0, self.tags[0]])
        roots, sides = np.linalg.eig(other)
        back = np.linalg.inv(sides)
        through = lambda n: ((sides * (roots / roots.max()) ** n) @ back).real
        ahead, before, last = [], np.array([1.0, 0.0]), -1
        for place, word in zip(places, found):
            before = before @ through(place - last - 1) @ np.exp(self.moves + [0, self.tags[word]])
            before /= before.sum()
            ahead.append(before)
            last = place
        after, out, following = np.ones(2), [], length
        for k in range(len(places) - 1, -1, -1):
            after = through(following - places[k] - 1) @ after
            after /= after.sum()
            both = ahead[k] * after
            out.append(both[1] / both.sum())
            following, after = places[k], np.exp(self.moves + [0, self.tags[found[k]]]) @ after
        return np.array(out[::-1])


def fit_field(found: np.ndarray, tagged: np.ndarray, odds: np.ndarray, *, steps: int = 300, rate: float = 0.3,
              penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Fit tag and move weights to windows of word numbers (0: any other word) and their tags, by forward-backward.

    The less the windows tell about a word, the nearer its weight stays to its log ``odds``.
    """
    n_words, expected_tags = len(odds), np.append(0.0, odds)
    tags, moves = expected_tags.copy(), np.zeros((2, 2))
    n, length = found.shape
    seen = np.bincount(found[tagged], minlength=n_words + 1).astype(float)
    steps_seen = np.zeros((2, 2))
    np.add.at(steps_seen, (np.pad(tagged, ((0, 0), (1, 0)))[:, :-1].astype(int), tagged.astype(int)), 1)
    momentum = [np.zeros_like(tags), np.zeros_like(moves)]
    for _ in range(steps):
        emit = np.stack([np.zeros_like(found, float), tags[found]], -1)
        go = np.exp(moves)
        ahead, after = np.zeros((length, n, 2)), np.ones((length, n, 2))
        state = np.tile([1.0, 0.0], (n, 1))
        for i in range(length):
            state = (state @ go) * np.exp(emit[:, i])
            ahead[i] = state = state / state.sum(1, keepdims=True)
        for i in range(length - 2, -1, -1):
            state = (after[i + 1] * np.exp(emit[:, i + 1])) @ go.T
            after[i] = state / state.sum(1, keepdims=True)
        both = ahead * after
        both /= both.sum(2, keepdims=True)
        expected = np.bincount(found.T.ravel(), both[:, :, 1].ravel(), n_words + 1)
        before = np.concatenate([np.tile([1.0, 0.0], (1, n, 1)), ahead[:-1]])
        pairs = before[..., :, None] * go * (after * np.exp(emit.transpose(1, 0, 2)))[..., None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        for k, (weights, gradient, usual) in enumerate(((tags, (seen - expected) / n, expected_tags), (moves, (steps_seen - pairs.sum((0, 1))) / n, 0))):
            momentum[k] = 0.9 * momentum[k] + gradient - penalty * (weights - usual)
            weights += rate * momentum[k]
    return tags, moves


def fit(docs: DataFrame, labels: DataFrame, *, text: str = "text", label: str = "toxic", key: str = "doc_id",
        sample: int = SAMPLE) -> Field:
    """Learn words from all labelled documents, and the field from at most ``sample`` of them; rows without a label or text are left out."""
    labelled = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("key"), (F.col(label) == 1).alias("toxic"))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    words, share = offensive_words(texts, labelled, WORDS)
    rows = texts.join(F.broadcast(sampling.bounded(labelled, "key", sample)), "key").select("key", "text", "toxic")
    numbers = {word: i + 1 for i, word in enumerate(words)}

    def windows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows around known words, and the first one of each text; each with the label of its text."""
        for part in batches.pieces(parts, "text"):
            for doc, raw, toxic in zip(part.column("key").to_pylist(), batches.raw_texts(part.column("text")), part.column("toxic").to_pylist()):
                found = [0] * REACH + [numbers.get(word, 0) for word in raw.translate(PLAIN).split()] + [0] * (2 * REACH + 1)
                starts = [0, *(i - REACH for i, word in enumerate(found) if word)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([hash((doc, i)) for i in range(len(starts))]), pa.array([toxic] * len(starts)),
                     pa.array([found[i:i + 2 * REACH + 1] for i in starts], pa.list_(pa.int32()))],
                    ["place", "toxic", "window"])

    learnt = rows.mapInArrow(windows, "place long, toxic boolean, window array<int>")
    taken = learnt.orderBy("place").limit(WINDOWS).toPandas()
    if not len(taken):
        return Field({}, np.zeros(1), np.zeros((2, 2)), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    found = np.stack(taken["window"].to_numpy())
    tags, moves = fit_field(found, (found > 0) & taken["toxic"].to_numpy()[:, None], np.array(list(words.values())))
    # With the plain field a score's log odds are the evidence itself.
    plain = tag(rows.select("toxic", "text"), Field(numbers, tags, moves)).select(
        F.col("toxic").cast("double"), F.log(F.col("score") / (1 - F.col("score"))).alias("evidence")).toPandas()
    return Field(numbers, tags, moves, *calibrate(plain["evidence"].to_numpy(), plain["toxic"].to_numpy()))


def calibrate(evidence: np.ndarray, toxic: np.ndarray, penalty: float = 1e-2, steps: int = 30) -> tuple[float, float]:
    """Fit the log odds of being toxic as a line over the evidence."""
    terms, weights = np.stack([np.ones(len(evidence)), evidence], 1), np.zeros(2)
    for _ in range(steps):
        chances = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
        curve = (terms * (chances * (1 - chances))[:, None]).T @ terms + penalty * np.eye(2)
        weights += np.linalg.solve(curve, terms.T @ (toxic - chances) - penalty * weights)
    return float(weights[0]), float(weights[1])


def tag(docs: DataFrame, field: Field, *, text: str = "text") -> DataFrame:
    """Add ``score`` and ``spans`` to every row; columns of these names are replaced.

    ``spans`` lists the words more likely toxic than not: where each starts and
    ends, in characters, and its probability. A null or empty text has no spans
    and the score of a text without known words. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def apply(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for part in batches.pieces(rows, text):
            scores, found = [], []
            for raw in batches.raw_texts(part.column(text)):
                plain = raw.translate(PLAIN)
                words = plain.split()
                scores.append(field.score(np.zeros(0)))
                found.append([])
                if not field.words.keys().isdisjoint(words):
                    places = [i for i, word in enumerate(words) if word in field.words]
                    chances = field.chances(places, [field.words[words[i]] for i in places], len(words))
                    scores[-1] = field.score(chances)
                    wanted = {place: float(p) for place, p in zip(places, chances) if p > 0.5}
                    found[-1] = [{"start": len(raw[:m.start()].decode()), "end": len(raw[:m.end()].decode()), "probability": wanted[i]}
                                 for i, m in enumerate(re.finditer(rb"[^ ]+", plain)) if i in wanted]
            keep = [i for i, name in enumerate(part.schema.names) if name not in ("score", "spans")]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in keep), pa.array(scores, pa.float64()), pa.array(found, spans)],
                                             [*(part.schema.names[i] for i in keep), "score", "spans"])

    kept = docs.drop("score", "spans")
    added = StructType.fromDDL("score double, spans array<struct<start: int, end: int, probability: double>>")
    return docs.mapInArrow(apply, StructType(kept.schema.fields + added.fields))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are not learnt from."""
    return documents.fold(doc_id, 4) == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list the offending words; labels of fold 2 of 4 are held out."""
    docs = documents.read(spark, data_dir)
    field = fit(docs, documents.read(spark, data_dir, "labels").where(~held_out()))
    return tag(docs.select("doc_id", "text"), field).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "spans")
