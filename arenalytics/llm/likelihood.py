"""Log probability of whole texts under a subword lattice, beside a smoothed word model.

Every word is spelled by pieces of an existing vocabulary, which the words of
the training texts join as units. The model sums the probability of all
segmentations by a forward recursion in log space; the probability of a text is
that of its words and its end. A word's weight is its discounted frequency, and
what the discount frees goes to the pieces, weighted by how often they occur in
distinct words.

Words are looked up in a table of all words. The frequent ones, whose number is
bounded by their share of all tokens, are sent to every task; the others are
joined, so that no table that grows with the corpus is broadcast and no single
word is a hot key.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.llm import batches, documents
from arenalytics.session import work_path

#: A word is frequent from one in so many tokens on; at most so many words are.
FREQUENT = 1_000_000

#: Distinct words that a task counts before it passes the counts on.
COUNTED = 500_000

#: The end of a text, as a token; no word is empty.
END = b""

#: What the vocabulary puts before the first piece of a word.
WORD_START = "▁"


def count_words(docs: DataFrame, text: str, training: str) -> DataFrame:
    """Return ``word binary`` and ``n``, its count in the rows marked by the column ``training``; ends included.

    Words of other rows have a row too, with count 0 if they occur nowhere else.
    """

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for part in batches.pieces(rows, text):
            others: set[bytes] = set()
            for t, learn in zip(batches.raw_texts(part.column(text)), part.column(training).to_pylist()):
                words = t.translate(batches.LOWER).split()
                if learn:
                    seen.update(words)
                    seen[END] += 1
                else:
                    others.update(words)
            for word in others:
                seen.setdefault(word, 0)
            if len(seen) > COUNTED:
                yield pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.binary()), "n": pa.array(seen.values(), pa.int64())})
                seen.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.binary()), "n": pa.array(seen.values(), pa.int64())})

    counted = docs.select(text, training).mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def piece_weights(words: DataFrame, model: bytes) -> dict[str, float]:
    """Log probability (base e) of each vocabulary piece, from the vocabulary's own segmentation of each distinct word.

    ``words`` holds ``word`` and ``n``, its count in training. Every piece
    counts once more than seen, so that none is impossible. The result is as
    large as the vocabulary.
    """

    def use(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        used = [0] * encoder.get_piece_size()
        for batch in rows:
            texts = [word.decode() for word in batch.column("word").to_pylist()]
            for piece in chain.from_iterable(encoder.encode(texts)):
                used[piece] += 1
        yield pa.RecordBatch.from_pydict({"piece": pa.array(range(len(used)), pa.int32()), "n": pa.array(used, pa.int64())})

    learnt = words.where((F.col("n") > 0) & (F.col("word") != F.lit(END)))
    totals = dict(learnt.mapInArrow(use, "piece int, n long").groupBy("piece").agg(F.sum("n")).collect())
    names = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [i for i in range(names.get_piece_size()) if not names.is_control(i) and not names.is_unknown(i)]
    total = sum(totals.get(i, 0) + 1 for i in pieces)
    return {names.id_to_piece(i): math.log((totals.get(i, 0) + 1) / total) for i in pieces}


def lattice(weights: dict[str, float], spelling: float = 0.0) -> Callable[[str, float], float]:
    """Return the function from a word to the log of the summed probability of all its segmentations.

    Its second argument is the word's own probability as a unit, and ``spelling``
    the log probability that pieces are used instead. A character outside the
    vocabulary is spelled by the pieces of its bytes.
    """
    longest = max(map(len, weights), default=1)
    look = weights.get

    def spelled(char: str) -> float:
        return sum(look(f"<0x{byte:02X}>", -20.0) for byte in char.encode())

    def score(word: str, unit: float = 0.0) -> float:
        word = WORD_START + word
        sums = [spelling]
        for end in range(1, len(word) + 1):
            ways = [sums[start] + weight for start in range(max(0, end - longest), end)
                    if (weight := look(word[start:end])) is not None]
            if not ways or word[end - 1] not in weights:
                ways.append(sums[end - 1] + spelled(word[end - 1]))
            if end == len(word) and unit > 0:
                ways.append(math.log(unit))
            most = max(ways)
            sums.append(most if len(ways) == 1 else most + math.log(sum(math.exp(way - most) for way in ways)))
        return sums[-1]

    return score


def score_texts(docs: DataFrame, model: bytes, *, training: Column, doc_id: str = "doc_id", text: str = "text",
                frequent: int = FREQUENT) -> DataFrame:
    """Score every row of ``docs`` by models learnt from the rows where ``training`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (word model, each count raised by one) and
    ``score`` (subword lattice), both as log10 of the text's probability. Case of
    A-Z does not count; white space separates words; the end of the text is a
    token. A null or empty text has only its end. Repeated rows are scored each
    by itself; other columns may have any name.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    counted, scored = work_path(spark, "word-counts"), work_path(spark, "word-scores")
    count_words(source, "text", "learn").write.parquet(counted)
    words = spark.read.parquet(counted)
    total, distinct, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), *(F.count_if(c) for c in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2))).first()
    weights = spark.sparkContext.broadcast(piece_weights(words, model))
    discount = (once + 1) / (once + 2 * twice + 2)
    spelling = math.log((discount * distinct + 1) / (total + 1))

    def spell(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = lattice(weights.value, spelling)
        for batch in rows:
            found = [score(word.decode(), (n - discount) / (total + 1)) / math.log(10)
                     for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(found, pa.float64())],
                                             ["word", "n", "score"])

    (words.mapInArrow(spell, "word binary, n long, score double")
     .select("word", (F.col("n") > 0).cast("int").alias("known"), "score",
             F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1))).alias("base"),
             ((F.col("n") * frequent >= total) & (F.col("n") > 0) | (F.col("word") == F.lit(END))).alias("frequent"))
     .write.parquet(scored))
    table = spark.read.parquet(scored)
    often = spark.sparkContext.broadcast({row.word: (row.base, row.score, row.known) for row in map(
        _own_bytes, table.where("frequent").select("word", "base", "score", "known").toLocalIterator())})

    def look_up(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row a text with the sums over its frequent words, then one for each of its other words."""
        known = often.value
        for part in batches.pieces(rows, "text"):
            out: dict[str, list] = {name: [] for name in ("row", "doc_id", "word", "n", "known", "base", "score")}
            for row, doc, t in zip(part.column("row").to_pylist(), part.column("doc_id").to_pylist(),
                                   batches.raw_texts(part.column("text"))):
                words = t.translate(batches.LOWER).split()
                words.append(END)
                base = score = 0.0
                n_known, rest = 0, {}
                for word, n in Counter(words).items():
                    if found := known.get(word):
                        base += n * found[0]
                        score += n * found[1]
                        n_known += n * found[2]
                    else:
                        rest[word] = n
                out["row"] += [row] * (len(rest) + 1)
                out["doc_id"] += [doc] + [None] * len(rest)
                out["word"] += [None, *rest]
                out["n"] += [len(words), *rest.values()]
                for name, first in (("known", n_known), ("base", base), ("score", score)):
                    out[name] += [first] + [None] * len(rest)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["row"], pa.int64()), pa.array(out["doc_id"], part.schema.field("doc_id").type),
                 pa.array(out["word"], pa.binary()), pa.array(out["n"], pa.int64()), pa.array(out["known"], pa.int64()),
                 pa.array(out["base"], pa.float64()), pa.array(out["score"], pa.float64())], list(out))

    kind = source.schema["doc_id"].dataType.simpleString()
    sums = source.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        look_up, f"row long, doc_id {kind}, word binary, n long, known long, base double, score double")
    path = work_path(spark, "text-sums")
    sums.write.parquet(path)
    sums = spark.read.parquet(path)
    rare = (sums.where("word IS NOT NULL").select("row", "word", "n").join(table.where("NOT frequent"), "word")
            .select("row", F.lit(None).cast(kind).alias("doc_id"), F.lit(0).cast("long").alias("n"),
                    (F.col("n") * F.col("known")).alias("known"), (F.col("n") * F.col("base")).alias("base"),
                    (F.col("n") * F.col("score")).alias("score")))
    whole = sums.where("word IS NULL").drop("word").unionByName(rare)
    return whole.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("score").alias("score")).drop("row")


def _own_bytes(row):
    """The row with its word as bytes, by which tasks look it up."""
    values = row.asDict()
    return type(row)(**{**values, "word": bytes(values["word"])})


def document_likelihoods(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Score every document; documents of fold 2 of 7 are held out of learning.

    The vocabulary defaults to the piece model in the folder TOKENIZER_DIR.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    held_out = documents.fold("doc_id", 7) == 2
    scores = score_texts(documents.read(spark, data_dir), model, training=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
