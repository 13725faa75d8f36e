"""Byte-level BPE ids of whole texts, with very long texts cut into chunks that are split in parallel.

A text is first split into pre-tokens, then each pre-token is encoded on its
own. The split looks only forward, so two runs over one text that share one
boundary agree from there on. A long text is therefore cut into overlapping
chunks, each chunk is split by itself, and neighbours are stitched at the first
boundary that both found in their overlap.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalytics.llm import batches, documents

#: How a text is split into pre-tokens for the rank files of byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a chunk, and those it shares with the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10

#: Characters that the split may look at beyond the start of a match to choose its kind.
AHEAD = 8

#: Pre-tokens whose ids one worker keeps.
KEPT = 1 << 17


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one token in base64 and its id per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def default_ranks() -> dict[bytes, int]:
    """The multilingual vocabulary in the folder TOKENIZER_DIR."""
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@lru_cache(maxsize=2)
def _pattern(split: str) -> regex.Pattern:
    return regex.compile(split)


class PieceIds(dict):
    """Ids of pre-tokens, filled as they are met; starts afresh when full, so that memory stays bounded."""

    def __init__(self, ranks: dict[bytes, int], split: str):
        self.encode = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> list[int]:
        ids = self.encode(piece)
        if len(piece) <= 64:
            if len(self) >= KEPT:
                self.clear()
            self[piece] = ids
        return ids

    def of(self, found: Iterable[str]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.__getitem__, found)), np.int32)


def _id_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))


def encode(docs: DataFrame, ranks: dict[bytes, int], *, doc_id: str = "doc_id", text: str = "text",
           split: str = SPLIT, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Return ``doc_id`` and ``ids array<int>`` for every row of ``docs``.

    The ids are those of encoding each match of ``split`` by itself. A null or
    empty text has no ids. Repeated rows each get their ids; other columns of
    ``docs`` are not used and may have any name.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk

    def whole(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, find = PieceIds(shared.value, split), _pattern(split).findall
        for part in batches.pieces(rows, "text"):
            ids = [known.of(find(t)) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _id_lists(ids)], ["doc_id", "ids"])

    kind = source.schema["doc_id"].dataType.simpleString()
    short = source.where(~is_long).mapInArrow(whole, f"doc_id {kind}, ids array<int>")
    keyed = source.where(is_long).withColumn("row", F.monotonically_increasing_id())
    return short.unionByName(_encode_long(keyed, shared, kind, split, chunk, overlap))


def _encode_long(docs: DataFrame, shared, kind: str, split: str, chunk: int, overlap: int) -> DataFrame:
    """Ids of texts longer than a chunk: cut, split the chunks, stitch, encode between the stitches, join."""

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.pieces(rows, "text"):
            for doc, row, t in zip(*(part.column(c).to_pylist() for c in ("doc_id", "row", "text"))):
                for k, start in enumerate(range(0, len(t), chunk)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc], part.schema.field("doc_id").type), pa.array([row]), pa.array([k], pa.int32()),
                         pa.array([start + chunk + overlap >= len(t)]), pa.array([t[start:start + chunk + overlap]])],
                        ["doc_id", "row", "k", "whole", "chunk"])

    def boundaries(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Boundaries in the part shared with the chunk before, and in that shared with the next, from its start.

        Near the end of a cut chunk a match may lack what follows it, so boundaries there don't count.
        """
        for part in batches.pieces(rows, "chunk"):
            heads, tails = [], []
            for t, complete in zip(part.column("chunk").to_pylist(), part.column("whole").to_pylist()):
                ends = np.array([0, *(m.end() for m in _pattern(split).finditer(t))], np.int32)
                ends = ends if complete else ends[:-1][ends[:-1] <= len(t) - AHEAD]
                heads.append(ends[ends < overlap])
                tails.append(ends[ends >= chunk] - chunk)
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("k"), _id_lists(heads), _id_lists(tails)],
                                             ["row", "k", "head", "tail"])

    def between(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceIds(shared.value, split)
        for part in batches.pieces(rows, "chunk"):
            ids = []
            for t, start, end in zip(*(part.column(c).to_pylist() for c in ("chunk", "start", "end"))):
                found = []
                for m in _pattern(split).finditer(t, start):
                    if end is not None and m.start() >= end:
                        break
                    found.append(m[0])
                ids.append(known.of(found))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "row", "k")), _id_lists(ids)],
                                             ["doc_id", "row", "k", "ids"])

    def unstitched(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceIds(shared.value, split)
        for part in batches.pieces(rows, "text"):
            ids = [known.of(m[0] for m in _pattern(split).finditer(t)) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _id_lists(ids)], ["doc_id", "ids"])

    chunks = docs.mapInArrow(cut, f"doc_id {kind}, row long, k int, whole boolean, chunk string").repartition("row", "k")
    found = chunks.mapInArrow(boundaries, "row long, k int, head array<int>, tail array<int>")
    in_text = Window.partitionBy("row").orderBy("k")
    shares = F.array_min(F.array_intersect("tail", F.lead("head").over(in_text)))
    stitches = (found.select("row", "k", shares.alias("next"), F.lead("k").over(in_text).isNotNull().alias("goes_on"))
                .withColumns({"start": F.coalesce(F.lag("next").over(in_text), F.lit(0)),
                              "broken": F.max(F.col("goes_on") & F.col("next").isNull()).over(Window.partitionBy("row"))}))
    joined = chunks.join(stitches.where(~F.col("broken")).select("row", "k", "start", (F.col("next") + chunk).alias("end")),
                         ["row", "k"])
    by_chunk = joined.select("doc_id", "row", "k", "chunk", "start", "end").mapInArrow(
        between, f"doc_id {kind}, row long, k int, ids array<int>")
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("k", "ids"))), lambda part: part.ids)
    stitched = by_chunk.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.flatten(ordered).alias("ids"))
    # A pre-token as long as the overlap leaves no shared boundary: such a text is split in one run.
    broken = stitches.where("broken").select("row").distinct()
    rest = docs.join(broken, "row", "left_semi").select("doc_id", "text").mapInArrow(
        unstitched, f"doc_id {kind}, ids array<int>")
    return stitched.select("doc_id", "ids").unionByName(rest)


class Tokens:
    """The bytes of each id of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.table = np.full(max(ranks.values(), default=-1) + 1, None, object)
        for token, rank in ranks.items():
            self.table[rank] = token

    def joined(self, column: pa.Array) -> Iterator[tuple[np.ndarray, bytes]]:
        """The ids of each list and their bytes, one after the other; a null list has none."""
        for own in column:
            ids = own.values.to_numpy() if own.is_valid else np.zeros(0, np.int32)
            if len(ids) and ids.min() < 0:
                raise ValueError(f"No token has the id {ids.min()}")
            yield ids, b"".join(self.table[ids].tolist())


def decode(encoded: DataFrame, ranks: dict[bytes, int], *, ids: str = "ids", to: str = "bytes") -> DataFrame:
    """Add the column ``to``: the bytes of each row's ids, one after the other. Null ids give no bytes.

    Ids may end inside a character, so bytes are returned and not text. An id
    outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def join(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(shared.value)
        for batch in rows:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [text for _, text in tokens.joined(part.column(ids))]
                keep = [i for i, name in enumerate(part.schema.names) if name != to]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in keep), pa.array(found, pa.binary())],
                                                 [*(part.schema.names[i] for i in keep), to])

    kept = encoded.drop(to)
    return encoded.mapInArrow(join, kept.schema.add(to, "binary"))


def digests(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode the ids of each row; return ``doc_id``, ``n_tokens`` and the SHA-256 of ids and decoded bytes.

    Each text is decoded and digested where it is, so its bytes never leave the
    worker. ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def digest(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(shared.value)
        for batch in rows:
            found = [(len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), hashlib.sha256(text).hexdigest())
                     for ids, text in tokens.joined(batch.column("ids"))]
            counts, of_ids, of_bytes = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; one row each with its token count and the digests of ids and bytes.

    The rank file defaults to the multilingual one in the folder TOKENIZER_DIR.
    """
    ranks = load_ranks(ranks_path) if ranks_path else default_ranks()
    return digests(encode(documents.read(spark, data_dir), ranks), ranks)
