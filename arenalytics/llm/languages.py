"""Language of whole texts by sparse multinomial logistic regression on character n-grams.

An n-gram weighs its share of the text times its inverse document frequency.
Weights are learnt by follow-the-regularised-leader with elastic-net penalties,
and a temperature fitted on texts set aside turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.llm import batches, documents

#: Slots into which n-grams are hashed, and their lengths.
SLOTS, LENGTHS = 1 << 17, (1, 2, 3)

#: Labelled texts that the classifier is fitted on, about, and how many of them each language has at least, if there are
#: so many; the counts behind the document frequencies cover all.
SAMPLE, EACH = 8_000, 100

#: Bytes of text whose n-grams are held at once, as they take some fifty times their room.
PIECE = 1 << 20

#: What a text without a letter gets.
UNDETERMINED = "und"

#: Bytes as n-grams see them: lower case, and a space for every ASCII character that is no letter.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _ngrams(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each text starts (and the last ends), in characters, and for each length the slot of the n-gram at each place."""
    data, offsets = batches.byte_view(column)
    text = data.tobytes().translate(LETTERS)
    starts = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])[offsets]
    chars = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
    slots, rolled = [], np.zeros(len(chars), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        rolled = rolled[:len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1:] + np.uint32(n)
        if n in LENGTHS:
            slots.append(((rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOTS.bit_length() + 1)).astype(np.int32))
    return starts, slots


def _vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct slots of each text and their shares of its n-grams."""
    starts, slots = _ngrams(column)
    for start, end in zip(starts, starts[1:]):
        own = np.concatenate([s[start:max(start, end - n + 1)] for n, s in zip(LENGTHS, slots)])
        found, counts = np.unique(own, return_counts=True)
        yield found, counts / max(1, len(own))


def document_frequencies(docs: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """The number of texts, and in how many of them each slot occurs; sums are as large as the slots."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS + 1, np.int64)
        for part in batches.pieces(rows, text, PIECE):
            for found, _ in _vectors(part.column(text)):
                seen[found] += 1
                seen[SLOTS] += 1
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], ["slot", "n"])

    sums = np.zeros(SLOTS + 1)
    found = docs.select(text).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    sums[found["slot"].to_numpy()] = found["n"].to_numpy()
    return int(sums[SLOTS]), sums[:SLOTS]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def follow_the_leader(vectors: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int, *, epochs: int = 3,
                      rate: float = 0.5, smoothing: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """Fit one weight per slot and class; small sums of gradients leave a weight at exactly zero."""
    sums, squares = np.zeros((SLOTS, n_classes)), np.zeros((SLOTS, n_classes))

    def weights(slots: np.ndarray | slice) -> np.ndarray:
        z = sums[slots]
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((smoothing + np.sqrt(squares[slots])) / rate + l2))

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(vectors)):
            slots, values = vectors[i]
            now = weights(slots)
            error = _softmax(values @ now)
            error[classes[i]] -= 1
            gradient = values[:, None] * error
            grown = squares[slots] + gradient**2
            sums[slots] += gradient - (np.sqrt(grown) - np.sqrt(squares[slots])) / rate * now
            squares[slots] = grown
    return weights(slice(None))


def temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The factor on the scores under which the true classes are likeliest."""
    factors = np.geomspace(0.1, 30, 60)
    losses = [-np.log(_softmax(scores * f)[np.arange(len(classes)), classes] + 1e-12).mean() for f in factors]
    return float(factors[int(np.argmin(losses))])


@dataclass(frozen=True)
class Model:
    """Languages, and a weight for each slot and language into which idf and temperature have gone."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        starts, slots = _ngrams(column)
        totals, counts = np.zeros((len(starts) - 1, len(self.languages))), np.zeros(len(starts) - 1)
        for n, own in zip(LENGTHS, slots):
            ends = np.maximum(starts[:-1], starts[1:] - n + 1)
            counts += ends - starts[:-1]
            for k in range(len(self.languages)):
                summed = np.concatenate([[0], np.cumsum(self.weights[k][own], dtype=np.float64)])
                totals[:, k] += summed[np.minimum(ends, len(own))] - summed[np.minimum(starts[:-1], len(own))]
        chances = _softmax(totals / np.maximum(counts, 1)[:, None])
        return [self.languages[i] for i in chances.argmax(1)], chances.max(1)


def sample_of_each(labelled: DataFrame, total: int, sample: int, each: int = EACH) -> DataFrame:
    """About ``sample`` of the ``total`` rows ``key``, ``text``, ``lang``, chosen by hash; of a rare language about ``each``, or all it has."""
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 40)) / float(1 << 40)
    return labelled.join(F.broadcast(counts), "lang").where(
        (F.col("n") <= each) | (place < F.greatest(F.lit(sample / total), each / F.col("n")))).select("key", "text", "lang")


def fit(docs: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = SAMPLE) -> Model | None:
    """Learn from rows with a language; weights and temperature are fitted on about ``sample`` texts, and more for rare languages.

    Every language that a row has can be predicted. Without any labelled row there is no model.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"),
                                                                                   F.col(lang).alias("lang"))
    total, seen = document_frequencies(labelled, "text")
    if not total:
        return None
    # A slot seen in one text only says nothing about others.
    idf = np.where(seen > 1, np.log((1 + total) / (1 + seen)) + 1, 0)

    def vectors(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.pieces(rows, "text"):
            slots, shares = zip(*_vectors(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(slots, pa.list_(pa.int32())),
                                              pa.array(shares, pa.list_(pa.float32()))], ["lang", "slots", "shares"])

    rows = sample_of_each(labelled, total, sample).mapInArrow(
        vectors, "lang string, slots array<int>, shares array<float>").toArrow()
    names = rows["lang"].to_pylist()
    languages = sorted(set(names))
    classes = np.array([languages.index(name) for name in names])
    found = [(np.asarray(s.values), np.asarray(v.values) * idf[np.asarray(s.values)]) for s, v in zip(rows["slots"], rows["shares"])]
    # Shares are small; a common scale brings the vectors to about unit length.
    scale = 1 / max(1e-9, float(np.median([np.sqrt((v**2).sum()) for _, v in found])))
    found = [(s, v * scale) for s, v in found]
    # Every fifth text of a language is set aside, so that its first ones are always learnt from.
    order = np.argsort(classes, kind="stable")
    nth = np.empty(len(found), int)
    nth[order] = np.arange(len(found)) - np.searchsorted(classes[order], classes[order])
    aside = nth % 5 == 4
    learn = np.flatnonzero(~aside)
    if len(found) < 50 or not aside.any():
        aside, learn = np.ones(len(found), bool), np.arange(len(found))
    weights = follow_the_leader([found[i] for i in learn], classes[learn], len(languages))
    scores = np.array([found[i][1] @ weights[found[i][0]] for i in np.flatnonzero(aside)])
    factor = temperature(scores, classes[aside])
    return Model(languages, np.ascontiguousarray((weights * (idf * scale * factor)[:, None]).T.astype(np.float32)))


def identify(docs: DataFrame, model: Model | None, *, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, to every row; columns of these names are replaced.

    A null text or one without a letter is ``und`` with score 0, and so is every
    text if there is no model. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.pieces(rows, text, PIECE):
            column = part.column(text)
            names, scores = shared.value.predict(column) if shared.value else ([UNDETERMINED] * part.num_rows, np.zeros(part.num_rows))
            data, offsets = batches.byte_view(column)
            lower = data | 32
            plain = np.concatenate([[0], np.cumsum((lower >= 97) & (lower <= 122) & (data < 128))])[offsets]
            for i in np.flatnonzero(np.diff(plain) == 0):
                if not any(map(str.isalpha, column[int(i)].as_py() or "")):
                    names[i], scores[i] = UNDETERMINED, 0
            keep = [i for i, name in enumerate(part.schema.names) if name not in ("lang_pred", "score")]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in keep), pa.array(names, pa.string()), pa.array(scores)],
                                             [*(part.schema.names[i] for i in keep), "lang_pred", "score"])

    return docs.mapInArrow(predict, docs.drop("lang_pred", "score").schema.add("lang_pred", "string").add("score", "double"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that no language model learns from."""
    return documents.fold(doc_id, 4) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; documents of fold 2 of 4 are held out of learning."""
    docs = documents.read(spark, data_dir)
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
