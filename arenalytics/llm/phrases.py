"""Phrases whose words stick together, found with an index of each shard's words.

The words of a shard of texts are numbered and indexed in both directions by
their Burrows-Wheeler transforms. An interval of such an index stands for all
places of one phrase; extending it by a word to the left or right gives the
longer phrases with their counts, for all phrases of a length at once. Counts
of equal phrases are then summed across shards.

No part of a frequent phrase is rarer than the phrase. So the hashes of words
are counted first, then those of pairs of frequent words, and only runs of
frequent pairs are indexed. Last come the hashes of longer phrases in these
runs, so that a shard gives only phrases that are frequent in all shards
together. Hashes are counted by their first bits, in a fixed number of slots,
and the shards know the frequent slots from a bit map. When many hashes share a
slot, more is counted than needs to be, never less.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalytics.llm import batches, documents
from arenalytics.session import work_path

#: Words of a phrase, and how often one occurs at least.
LONGEST, LEAST = 4, 30

#: Hundredths of a phrase's occurrences that lie in one longer phrase for it to count as a part of that.
PART = 80

#: Phrases listed for each language, and the highest score.
LISTED, HIGHEST = 2000, 1_000_000

#: Words of a shard; a single longer text makes a shard of its own.
SHARD = 1 << 20

#: Slots of the bit maps of frequent words and pairs, of that of longer phrases, and of one part of a map (as powers of two).
SLOTS, LONGER_SLOTS, PART_SLOTS = 27, 29, 16

#: Tasks that add up the parts of a map; each holds its share of them, with one small number a slot.
MARKERS = 64

#: Lower case for A-Z, a space for a tab, and a byte that no text has for each sign that ends a piece.
PIECES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))

_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh32_intdigest(lang))


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = ((first ^ (first >> np.uint64(29))) * _STEP + second) * _STEP
    return (mixed ^ (mixed >> np.uint64(32))) * _STEP


class BitMap:
    """Which hashes are frequent, by their first bits. As few are, it is sent compressed."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.unused = np.uint64(64 - (8 * len(bits)).bit_length() + 1)

    def __getstate__(self) -> bytes:
        return zlib.compress(self.bits, 1)

    def __setstate__(self, state: bytes) -> None:
        self.__init__(np.frombuffer(zlib.decompress(state), np.uint8))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = hashes >> self.unused
        return (self.bits[found >> np.uint64(3)] >> (found & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Direction:
    """The transform of a text for extending phrases by the word before them: that word for each suffix in sorted
    order, and where the suffix that starts with it lies."""

    def __init__(self, text: np.ndarray):
        size = int(text.max(initial=0)) + 1
        pairs = np.unique(text * size + np.roll(text, -1), return_inverse=True)[1]
        order = np.argsort(pairs * (int(pairs.max(initial=0)) + 1) + np.roll(pairs, -2), kind="stable")
        self.before = text[order - 1]
        self.place = np.empty(len(text), np.int64)
        self.place[np.argsort(self.before, kind="stable")] = np.arange(len(text))
        self.starts = np.searchsorted(text[order], np.arange(size + 1))


class Phrases:
    """Phrases of one length in a shard: their words in columns, their number, and their interval in each direction."""

    def __init__(self, words: list[np.ndarray], counts: np.ndarray, left: np.ndarray, right: np.ndarray):
        self.words, self.counts, self.left, self.right = words, counts, left, right

    def where(self, kept: np.ndarray) -> Phrases:
        return Phrases([own[kept] for own in self.words], self.counts[kept], self.left[kept], self.right[kept])


class WordIndex:
    """An index of word numbers in both directions. Zero separates pieces of text and is in no phrase."""

    def __init__(self, text: np.ndarray):
        text = np.concatenate([[0], text, [0]])
        self.left, self.right = Direction(text), Direction(text[::-1])

    def words(self) -> Phrases:
        starts = self.left.starts
        found = Phrases([np.arange(1, len(starts) - 1)], np.diff(starts)[1:], starts[1:-1], starts[1:-1])
        return found.where(found.counts > 0)

    def extend(self, phrases: Phrases, to_left: bool) -> Phrases:
        """All phrases that are one word longer on one side."""
        index, own, other = (self.left, phrases.left, phrases.right) if to_left else (self.right, phrases.right, phrases.left)
        begins = np.cumsum(phrases.counts) - phrases.counts
        owners = np.repeat(np.arange(len(own)), phrases.counts)
        rows = np.arange(len(owners)) + (own - begins)[owners]
        added = index.before[rows]
        key = owners * len(index.starts) + added
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        at, counts = order[first], np.diff(np.append(first, len(order)))
        owners, added = owners[at], added[at]
        # In the other direction, the longer phrases lie within the shorter one's interval, by the added word.
        here, there = index.place[rows[at]], other[owners] + first - begins[owners]
        words = [column[owners] for column in phrases.words]
        longer = Phrases([added, *words] if to_left else [*words, added], counts, *((here, there) if to_left else (there, here)))
        return longer.where(added > 0)


@dataclass(frozen=True)
class Shard:
    """Texts as the numbers of their words, with zero after each piece; and the language, text and hash of each number."""

    text: np.ndarray
    langs: list[str | None]
    words: list[bytes | None]

    @cached_property
    def hashes(self) -> np.ndarray:
        return np.array([0, *map(word_hash, self.langs[1:], self.words[1:])], np.uint64)

    def pairs(self, words: BitMap) -> tuple[np.ndarray, np.ndarray]:
        """Where two frequent words follow each other, and the hash of each such pair."""
        known = np.append(False, words.holds(self.hashes[1:]))[self.text]
        at = np.flatnonzero(known[:-1] & known[1:])
        return at, pair_hash(self.hashes[self.text[at]], self.hashes[self.text[at + 1]])

    def longer(self, words: BitMap, pairs: BitMap, longest: int) -> np.ndarray:
        """The hash of every phrase of 3 to ``longest`` words whose pairs are all frequent."""
        at, hashes = self.pairs(words)
        frequent = pairs.holds(hashes)
        at, hashes = at[frequent], hashes[frequent]
        goes_on = np.zeros(len(self.text), bool)
        goes_on[at] = True
        found = [hashes[:0]]
        for length in range(2, longest):
            kept = goes_on[at + length - 1]
            at = at[kept]
            hashes = pair_hash(hashes[kept], self.hashes[self.text[at + length]])
            found.append(hashes)
        return np.concatenate(found)

    def runs(self, words: BitMap, pairs: BitMap) -> np.ndarray:
        """The text without what is in no frequent pair, and with zero wherever a pair isn't frequent."""
        at, hashes = self.pairs(words)
        goes_on = np.zeros(len(self.text), bool)
        goes_on[at[pairs.holds(hashes)]] = True
        kept = goes_on | np.append(False, goes_on[:-1])
        return np.insert(self.text[kept], np.flatnonzero(~goes_on[kept]) + 1, 0)


class Words(dict):
    """The numbers of one language's words in a shard, given as they are met; the end of a piece is zero."""

    def __init__(self, lang: str, shard: Shard):
        super().__init__({b"\xff": 0})
        self.lang, self.shard = lang, shard

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.shard.words)
        self.shard.words.append(word)
        self.shard.langs.append(self.lang)
        return number


def shards(rows: Iterator[pa.RecordBatch], words: int) -> Iterator[Shard]:
    """Gather texts with their languages into shards of so many words."""
    parts, size, by_lang, shard = [], 0, {}, Shard(np.zeros(0, np.int64), [None], [None])
    for part in batches.pieces(rows, "text"):
        for lang, raw in zip(part.column("lang").to_pylist(), batches.raw_texts(part.column("text"))):
            if lang not in by_lang:
                by_lang[lang] = Words(lang, shard)
            found = (raw.translate(PIECES) + b"\xff").replace(b"\xff", b" \xff ").split(b" ")
            parts.append(np.fromiter(map(by_lang[lang].__getitem__, filter(None, found)), np.int64))
            size += len(parts[-1])
            if size >= words:
                yield replace(shard, text=np.concatenate(parts))
                parts, size, by_lang, shard = [], 0, {}, Shard(shard.text, [None], [None])
    if parts:
        yield replace(shard, text=np.concatenate(parts))


def packed(hashes: np.ndarray, slots: int, least: int) -> pa.RecordBatch:
    """How many hashes are in each slot, one row for each part of the bit map. ``least`` stands for all higher numbers."""
    found = np.sort((hashes >> np.uint64(64 - slots)).astype(np.uint32))
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
    slots, sums = found[first], np.minimum(np.diff(np.append(first, len(found))), least)
    parts = slots >> PART_SLOTS
    starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])[:len(parts)])
    places = np.split(slots.astype(np.uint16), starts[1:])
    sums = np.split(sums.astype(np.min_scalar_type(least)), starts[1:])
    rows = range(len(starts))
    return pa.RecordBatch.from_arrays([pa.array(parts[starts].astype(np.int32)), pa.array([places[i].tobytes() for i in rows], pa.binary()),
                                       pa.array([sums[i].tobytes() for i in rows], pa.binary())], ["part", "places", "counts"])


def frequent_hashes(docs: DataFrame, words: BitMap | None, least: int, shard_words: int, pairs: BitMap | None = None,
                    longest: int = LONGEST) -> BitMap:
    """The hashes of words, of pairs of frequent ``words``, or of longer phrases of frequent ``pairs``, that occur ``least``
    times in all of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))
    slots = LONGER_SLOTS if pairs else SLOTS

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = shared.value
        for shard in shards(rows, shard_words):
            found = (shard.longer(words, pairs, longest) if pairs else shard.pairs(words)[1] if words
                     else shard.hashes[shard.text[shard.text > 0]])
            yield packed(found, slots, least)

    def mark(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the parts of the bit map that meet in this task; all of them together have one small number a slot."""
        sums: dict[int, np.ndarray] = {}
        for batch in rows:
            for part, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
                held = sums.setdefault(part, np.zeros(1 << PART_SLOTS, np.min_scalar_type(2 * least)))
                at = np.frombuffer(places, np.uint16)
                held[at] = np.minimum(held[at] + np.frombuffer(counts, np.min_scalar_type(least)), least)
        bits = [zlib.compress(np.packbits(held >= least, bitorder="little"), 1) for held in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(bits, pa.binary())], ["part", "bits"])

    marked = docs.mapInArrow(count, "part int, places binary, counts binary").repartition(MARKERS, "part").mapInArrow(mark, "part int, bits binary")
    bits = np.zeros((1 << slots - PART_SLOTS, 1 << PART_SLOTS - 3), np.uint8)
    for row in marked.collect():
        bits[row.part] = np.frombuffer(zlib.decompress(row.bits), np.uint8)
    return BitMap(bits.ravel())


def frequent_phrases(docs: DataFrame, *, longest: int = LONGEST, least: int = LEAST, text: str = "text", lang: str = "lang",
                     shard_words: int = SHARD) -> DataFrame:
    """Every phrase of at most ``longest`` words that occurs ``least`` times in its language, as ``lang``, ``phrase``,
    ``words`` and ``n``, stored in the work folder; and for each language one row with a null phrase and all its words."""
    source = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = frequent_hashes(source, None, least, shard_words)
    pairs = frequent_hashes(source, words, least, shard_words)
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs, frequent_hashes(source, words, least, shard_words, pairs, longest)))

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, phrases = shared.value
        for shard in shards(rows, shard_words):
            langs, names = pa.array(shard.langs, pa.string()), pa.array(shard.words, pa.binary()).cast(pa.string())
            counts = np.bincount(shard.text, minlength=len(shard.words))
            total = pa.table({"lang": langs, "n": counts}).slice(1).group_by("lang").aggregate([("n", "sum")]).combine_chunks()
            yield pa.RecordBatch.from_arrays([*(total[name].combine_chunks() for name in ("lang", "n_sum")), pa.nulls(len(total), pa.string()),
                                              pa.array([0] * len(total), pa.int32())], ["lang", "n", "phrase", "words"])
            known = np.flatnonzero(np.append(False, words.holds(shard.hashes[1:])))
            index = WordIndex(shard.runs(words, pairs))
            longer = index.words()
            for length in range(1, longest + 1):
                if length > 1:
                    longer = index.extend(longer, to_left=length % 2 == 1)
                if length > 2:
                    longer = longer.where(phrases.holds(reduce(pair_hash, (shard.hashes[own] for own in longer.words))))
                columns, n = (longer.words, longer.counts) if length > 1 else ([known], counts[known])
                phrase = pc.binary_join_element_wise(*(names.take(pa.array(own)) for own in columns), " ")
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(columns[0])), pa.array(n), phrase, pa.array(np.full(len(n), length, np.int32))],
                                                 ["lang", "n", "phrase", "words"])

    path = work_path(docs.sparkSession, "phrases")
    found = source.mapInArrow(count, "lang string, n long, phrase string, words int").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    found.where((F.col("n") >= least) | F.col("phrase").isNull()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def collocations(docs: DataFrame, *, longest: int = LONGEST, least: int = LEAST, listed: int = LISTED,
                 text: str = "text", lang: str = "lang", shard_words: int = SHARD) -> DataFrame:
    """The first ``listed`` phrases of each language by how well their words stick together.

    A phrase has ``a`` occurrences. Cut in two, its parts have ``l`` and ``r``,
    and its ``score`` is ``2 * HIGHEST * a / (l + r)``, rounded down, at the cut
    where that is least; the first such cut counts. ``n`` is the number of all
    words of the language. Phrases mostly found within one longer phrase are left
    out. Ties go to the more frequent phrase, then by name. A null language is
    ``und``; a null or empty text has no words, and repeated rows count each.
    """
    counts = frequent_phrases(docs, longest=longest, least=least, text=text, lang=lang, shard_words=shard_words)
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    shorter = F.array(F.expr("substr(phrase, length(substring_index(phrase, ' ', 1)) + 2)"),
                      F.expr("substr(phrase, 1, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)"))
    around = phrases.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = phrases.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < PART * F.col("a"), F.lit(True)))
    cuts = whole.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).withColumn(
        "first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substr(phrase, length(first) + 2)"))
    side = lambda name, n: counts.where(F.col("phrase").isNotNull()).select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"]).withColumn(
        "score", F.expr(f"CAST(a AS DECIMAL(20, 0)) * {2 * HIGHEST} div (CAST(l AS DECIMAL(20, 0)) + r)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
    totals = counts.where(F.col("phrase").isNull()).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language of the documents whose words stick together most."""
    return collocations(documents.read(spark, data_dir))
