"""BPE ids of words with a marked end, by merge rounds over many words at once.

The words that a batch of texts brings anew lie end to end in one array of
symbols. Each round looks up the rank of every pair of neighbours by binary
search over the sorted pair keys, and merges the lowest-ranked pair of every
word, so the number of rounds follows the longest word and not the number of
words. White space only separates words here; it has no ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arenalytics.llm import batches, documents

#: Rank of a pair that is never merged.
NEVER = np.iinfo(np.int64).max

#: Symbols of a word from which on it is merged by itself: rounds would go over all of it for each pair.
LONG = 1 << 11

#: Distinct chunks whose ids one worker keeps, and ids decoded together.
KEPT, DECODED = 1 << 19, 1 << 20

#: The bytes that stand for themselves in byte-level vocabularies; the others follow from 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]

#: The code of the character that stands for each byte.
BYTE_CODES = np.zeros(256, np.uint16)
BYTE_CODES[PRINTED + sorted({*range(256)} - {*PRINTED})] = [*PRINTED, *range(256, 512 - len(PRINTED))]


class Vocabulary:
    """A BPE vocabulary with word ends, from the JSON text of its file. What is derived from it is built on first use."""

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def parts(self) -> dict:
        parts = json.loads(self.definition)
        if parts["model"]["type"] != "BPE" or not parts["model"].get("end_of_word_suffix"):
            raise ValueError("The vocabulary must be BPE with marked word ends")
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in parts["added_tokens"]):
            raise ValueError("Added tokens must be matched as they stand, and hold no white space")
        return parts

    @cached_property
    def names(self) -> np.ndarray:
        """The text of each id."""
        ids = self.parts["model"]["vocab"] | self.added
        names = np.full(max(ids.values()) + 1, None, object)
        names[list(ids.values())] = list(ids)
        return names

    @cached_property
    def texts(self) -> pa.Array:
        return pa.array(self.names, pa.string())

    @cached_property
    def added(self) -> dict[str, int]:
        return {token["content"]: token["id"] for token in self.parts["added_tokens"]}

    @cached_property
    def added_pattern(self) -> re.Pattern | None:
        found = sorted(self.added, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, found)) + ")") if found else None

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        if [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(" a\n b ")] != ["a", "b"]:
            raise ValueError("The vocabulary must drop white space between words")
        return tokenizer

    @cached_property
    def special(self) -> re.Pattern:
        """What only the library splits: added tokens, and characters that not every Unicode version sees alike."""
        return re.compile("|".join(["[^\x21-\x7e\xa1-\u024f]", *map(re.escape, self.added)]))

    @cached_property
    def plain(self) -> tuple[dict[int, str], regex.Pattern]:
        """For all other text: how each character is normalised, and the pattern of a word or a line end."""
        normalizer = self.library.normalizer
        codes = [*range(0x21, 0x7f), *range(0xa1, 0x250)]
        split = next(s for s in self.parts["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
        return {c: normalizer.normalize_str(chr(c)) for c in codes if normalizer}, regex.compile(rf"\n|{split['pattern']['Regex']}")

    @cached_property
    def symbols(self) -> np.ndarray:
        """The ids of each byte's character, inside a word and at its end."""
        vocab, end = self.parts["model"]["vocab"], self.parts["model"]["end_of_word_suffix"]
        table = np.full((2, 512), -1, np.int64)
        for token, number in vocab.items():
            if len(token) == 1:
                table[0, ord(token)] = number
                table[1, ord(token)] = vocab[token + end]
        return table

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of the pairs, with the rank and the result of each."""
        vocab = self.parts["model"]["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in self.parts["model"]["merges"]]
        left, right, made = (np.array([vocab[text] for text in side], np.int64) for side in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        born = np.full(len(self.names), -1)
        born[made] = np.arange(len(pairs))
        if len(np.unique(made)) < len(made) or (np.maximum(born[left], born[right]) >= np.arange(len(pairs))).any():
            raise ValueError("Every merge must make a new symbol, of symbols that earlier merges made")
        keys = left * len(self.names) + right
        order = np.argsort(keys)
        return keys[order], order, made[order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair of symbols, and what it merges to."""
        keys, ranks, made = self.merges
        wanted = left * len(self.names) + right
        places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[places] == wanted, ranks[places], NEVER), made[places]


def merge_words(vocabulary: Vocabulary, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge words that lie end to end in ``symbols``; return the ids in the same form, and how many each word has."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    finished = [(owners[:0], symbols[:0])]
    ranks, made = vocabulary.ranks(symbols, np.append(symbols[1:], 0))
    ranks[np.cumsum(lengths[lengths > 0]) - 1] = NEVER
    while len(symbols):
        starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(symbols))))
        done = lowest == NEVER
        finished.append((owners[done], symbols[done]))
        chosen = (ranks == lowest) & ~done
        if (chosen[1:] & chosen[:-1]).any():
            # Where one symbol repeats, its pairs overlap: every other one counts, from the left.
            places = np.arange(len(symbols))
            chosen &= (places - np.maximum.accumulate(np.where(chosen, -1, places))) % 2 == 1
        kept = ~done & ~np.append(False, chosen[:-1])
        symbols, ranks = np.where(chosen, made, symbols)[kept], ranks[kept]
        owners, made, chosen = owners[kept], made[kept], chosen[kept]
        # Only new symbols and those before them are in new pairs.
        new = np.flatnonzero(chosen | np.append(chosen[1:], False))
        after = np.minimum(new + 1, len(symbols) - 1)
        found, made[new] = vocabulary.ranks(symbols[new], symbols[after])
        ranks[new] = np.where((after > new) & (owners[after] == owners[new]), found, NEVER)
    owners, symbols = (np.concatenate(side) for side in zip(*finished))
    return symbols[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(lengths))


def merge_long_word(vocabulary: Vocabulary, symbols: np.ndarray) -> list[int]:
    """Merge one word with a queue of its pairs, for words too long to go over again and again."""
    keys, order, results = vocabulary.merges
    size = len(vocabulary.names)
    known = dict(zip(keys.tolist(), zip(order.tolist(), results.tolist())))
    word, after, before = symbols.tolist(), list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    ranks, _ = vocabulary.ranks(symbols[:-1], symbols[1:])
    queue = [(int(ranks[i]), i, word[i], word[i + 1]) for i in np.flatnonzero(ranks != NEVER).tolist()]
    heapq.heapify(queue)
    while queue:
        _, i, left, right = heapq.heappop(queue)
        j = after[i]
        if word[i] != left or j == len(word) or word[j] != right:
            continue
        word[i], word[j], after[i] = known[left * size + right][1], -1, after[j]
        if after[j] < len(word):
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < len(word) and (found := known.get(word[a] * size + word[b])):
                heapq.heappush(queue, (found[0], a, word[a], word[b]))
    return [symbol for symbol in word if symbol >= 0]


class Numbers(dict):
    """Numbers of keys, given as they are met."""

    def __missing__(self, key: bytes | str) -> int:
        self[key] = number = len(self)
        return number


def gathered(values: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` with the given numbers, one after the other, and the length of each; ``ends`` starts with zero."""
    lengths = (ends[1:] - ends[:-1])[numbers]
    shift = ends[numbers] - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths


class Encoder:
    """Ids of the chunks between white space; starts afresh when full, so that memory stays bounded."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.chunks, self.ids, self.ends = Numbers(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has."""
        if len(self.chunks) > KEPT:
            self.forget()
        split = [text.split() for text in texts]
        known = len(self.chunks)
        numbers = np.fromiter(map(self.chunks.__getitem__, chain.from_iterable(split)), np.int64)
        self.learn([chunk.decode() for chunk in islice(self.chunks, known, None)])
        ids, lengths = gathered(self.ids, self.ends, numbers)
        return ids, np.diff(np.append(0, np.cumsum(lengths))[np.cumsum([0, *map(len, split)])])

    def learn(self, chunks: list[str]) -> None:
        """Add the ids of new chunks, merging all their words together."""
        vocabulary, words = self.vocabulary, Numbers()
        cases, pattern = vocabulary.plain
        special = [vocabulary.special.search(chunk) is not None for chunk in chunks]
        line = "\n".join("" if other else chunk for chunk, other in zip(chunks, special)).translate(cases)
        found = np.fromiter((words[word] if word != "\n" else -1 for word in pattern.findall(line)), np.int64)
        # The library gives words in characters that stand for bytes; an added token counts as a word below zero.
        n_plain, others = len(words), Numbers()
        parts = {i: [-2 - part if isinstance(part, int) else n_plain + others[part] for part in self.parts_of(chunks[i])]
                 for i in np.flatnonzero(special).tolist()}
        codes = [BYTE_CODES[np.frombuffer("".join(words).encode(), np.uint8)], np.frombuffer("".join(others).encode("utf-16-le"), np.uint16)]
        lengths = np.array([*(len(word.encode()) for word in words), *map(len, others)], np.int64)
        ids, counts = self.ids_of_words(np.concatenate(codes), lengths)
        added = np.arange(len(vocabulary.names))  # behind the words, each id of an added token by itself
        ids, ends = np.append(ids, added), np.cumsum(np.concatenate([[0], counts, np.ones(len(added), np.int64)]))

        own = np.bincount(np.cumsum(found == -1)[found >= 0], minlength=len(chunks)) if len(chunks) else np.zeros(0, np.int64)
        order = found[found >= 0]
        if parts:
            own[list(parts)] = list(map(len, parts.values()))
            numbers = np.zeros(own.sum(), np.int64)
            of_other = np.repeat(np.array(special), own)
            numbers[~of_other] = order
            numbers[of_other] = list(chain.from_iterable(parts.values()))
            order = np.where(numbers < 0, len(lengths) - 2 - numbers, numbers)
        new, sizes = gathered(ids, ends, order)
        per_chunk = np.diff(np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(own))])
        self.ids = np.concatenate([self.ids, new.astype(np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(per_chunk)])

    def parts_of(self, chunk: str) -> Iterator[str | int]:
        """The words of a chunk by the library, and the ids of its added tokens."""
        library, added = self.vocabulary.library, self.vocabulary.added
        for text in self.vocabulary.added_pattern.split(chunk) if self.vocabulary.added_pattern else [chunk]:
            if text in added:
                yield added[text]
            elif text:
                plain = library.normalizer.normalize_str(text) if library.normalizer else text
                yield from (word for word, _ in library.pre_tokenizer.pre_tokenize_str(plain))

    def ids_of_words(self, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, given end to end in the codes that stand for their bytes, and how many each has."""
        ends = np.cumsum(lengths)
        last = np.zeros(len(codes), np.int64)
        last[ends - 1] = 1
        symbols = self.vocabulary.symbols[last, codes]
        long = lengths > LONG
        ids, counts = merge_words(self.vocabulary, symbols[~np.repeat(long, lengths)], np.where(long, 0, lengths))
        for i in np.flatnonzero(long).tolist():
            merged = merge_long_word(self.vocabulary, symbols[ends[i] - lengths[i]:ends[i]])
            ids = np.insert(ids, counts[:i].sum(), merged)
            counts[i] = len(merged)
        return ids, counts


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a JSON file; by default the one with word ends in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return Vocabulary(file.read())


def encode(docs: DataFrame, vocabulary: Vocabulary, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``ids array<int>`` for every row of ``docs``.

    Added tokens that stand in a text get their own ids. A null or empty text,
    or one of white space only, has no ids. Repeated rows each get their ids;
    other columns of ``docs`` are not used and may have any name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def apply(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for part in batches.pieces(rows, "text"):
            ids, counts = encoder.encode(batches.raw_texts(part.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(apply, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decoded(vocabulary: Vocabulary, column: pa.Array) -> pa.Array:
    """The texts of each list's ids, with a space between two; a null list has none."""
    column = pc.fill_null(column, pa.scalar([], column.type))
    ids = column.flatten().to_numpy(zero_copy_only=False)
    if len(ids) and (ids.min() < 0 or ids.max() >= len(vocabulary.names)):
        raise ValueError("An id is not in the vocabulary")
    texts = vocabulary.texts.take(pa.array(ids))
    if texts.null_count:
        raise ValueError("An id is not in the vocabulary")
    ends = np.append(0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), texts), " ")


def slices(rows: Iterator[pa.RecordBatch], ids: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with a bounded number of ids; a single longer list makes a run of its own."""
    for batch in rows:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // DECODED, prepend=0))
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def decode(encoded: DataFrame, vocabulary: Vocabulary, *, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the column ``to``: the texts of each row's ids, word ends included, with a space between two.

    Null ids give an empty text. An id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def join(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(rows, ids):
            keep = [i for i, name in enumerate(part.schema.names) if name != to]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in keep), decoded(shared.value, part.column(ids))],
                                             [*(part.schema.names[i] for i in keep), to])

    return encoded.mapInArrow(join, encoded.drop(to).schema.add(to, "string"))


def digests(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ids of each row; return ``doc_id``, ``n_tokens`` and the SHA-256 of ids and decoded text.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers, ``decoded_sha256`` the text in UTF-8.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for part in slices(rows, "ids"):
            ids = [own.values.to_numpy().astype("<u4") if own.is_valid else np.zeros(0, "<u4") for own in part.column("ids")]
            texts = batches.raw_texts(decoded(shared.value, part.column("ids")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array(map(sha, ids), pa.string()), pa.array(map(sha, texts), pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def word_piece_digests(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every document; one row each with its token count and the digests of ids and decoded text."""
    vocabulary = load_vocabulary(vocabulary_path)
    return digests(encode(documents.read(spark, data_dir), vocabulary), vocabulary)
