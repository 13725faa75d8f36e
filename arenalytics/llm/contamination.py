"""Passages of benchmark items in training texts, found by a generalised suffix automaton.

The automaton holds every run of words of the items. Each text streams through
it while the length of the longest matching run is tracked; wherever that
reaches the length of a window, the words of the window are hit.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arenalytics.llm import batches, documents

#: Words of a window; a shorter item is one window.
WINDOW = 13

#: A text is contaminated from one hit word in so many on.
COVERAGE = 20

#: Words of items that one automaton holds; more items make more automata, which texts pass one after the other.
HELD = 1_000_000

#: Bytes as words see them: lower case, and a space for every ASCII character that is no letter or digit.
PLAIN = bytes(b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


class SuffixAutomaton:
    """All runs of words of some items. State 0 is the empty run; ``link`` leads to the longest shorter context."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.go: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        items = [(name, words) for name, words in items if words]
        self.words = {word for _, words in items for word in words}
        self.least = min([window, *(len(words) for _, words in items)])
        for _, words in items:
            last = 0
            for word in words:
                last = self._add(last, word)
        # Items by the state of each of their windows; ``short`` has those of fewer words than a window, with their length.
        self.items: dict[int, set[str | None]] = {}
        short: dict[int, list[tuple[int, str | None]]] = {}
        for name, words in items:
            for i, state, length in self.run(words):
                if length >= window:
                    self.items.setdefault(self._context(state), set()).add(name)
                elif i == len(words) - 1:
                    short.setdefault(state, []).append((length, name))
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        if short:
            for state in sorted(range(1, len(self.go)), key=self.longest.__getitem__):
                if found := self.short.get(self.link[state], []) + short.get(state, []):
                    self.short[state] = found

    def _new(self, longest: int, link: int, go: dict[bytes, int]) -> int:
        self.go.append(go)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.go) - 1

    def _divide(self, state: int, word: bytes) -> int:
        """The state for the longest run at ``state`` followed by ``word``, split off from a longer one if need be."""
        target = self.go[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        part = self._new(self.longest[state] + 1, self.link[target], dict(self.go[target]))
        self.link[target] = part
        while state >= 0 and self.go[state].get(word) == target:
            self.go[state][word] = part
            state = self.link[state]
        return part

    def _add(self, last: int, word: bytes) -> int:
        if word in self.go[last]:
            return self._divide(last, word)
        new = self._new(self.longest[last] + 1, 0, {})
        while last >= 0 and word not in self.go[last]:
            self.go[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._divide(last, word)
        return new

    def _context(self, state: int) -> int:
        """The state of the last ``window`` words of a run that is at least as long."""
        while self.longest[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def run(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """For each word, the state and the length of the longest run of items that ends there."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.go[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.go[state]:
                state, length = self.go[state][word], length + 1
            yield i, state, length

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """The word ranges that windows cover, in order and merged where they touch, and the items they belong to."""
        ranges: list[tuple[int, int]] = []
        items: set[str | None] = set()
        known = bytes(map(self.words.__contains__, words))
        for part in re.finditer(b"\x01{%d,}" % self.least, known):
            for i, state, length in self.run(words[part.start():part.end()]):
                reach = 0
                if length >= self.window:
                    reach = self.window
                    items |= self.items[self._context(state)]
                for n, name in self.short.get(state, ()):
                    if n <= length:
                        reach = max(reach, n)
                        items.add(name)
                if reach:
                    end = part.start() + i + 1
                    start = end - reach
                    while ranges and ranges[-1][1] >= start:
                        start = min(start, ranges.pop()[0])
                    ranges.append((start, end))
        return ranges, items


def _automata(benchmark: DataFrame, item_id: str, text: str, window: int, held: int) -> Iterator[SuffixAutomaton]:
    """Automata over the items, each of about ``held`` words; the items of one at a time are read here."""
    items = benchmark.where(F.col(text).isNotNull()).select(F.col(item_id).cast("string").alias("name"), F.col(text).alias("text"))
    bytes_each = held * 6
    shares = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / bytes_each)
    for k in range(shares):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(shares)) == k)
        yield SuffixAutomaton([(row.name, row.text.encode().translate(PLAIN).split()) for row in own.toLocalIterator()], window)


def find(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
         window: int = WINDOW, coverage: int = COVERAGE, held: int = HELD) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated`` to every row; columns of these names are replaced.

    ``spans`` are the ranges of hit words, ``items`` the distinct ids behind them
    as sorted text (an item without an id still hits). Words are runs of letters
    and digits, without regard to the case of A-Z. A null or empty text has no
    words and is clean; items without words hit nothing. Repeated rows stay.
    """
    added = StructType.fromDDL("n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>, contaminated boolean")
    found = docs.drop(*added.names).withColumns({f.name: F.lit(None).cast(f.dataType) for f in added.fields})
    schema, names = found.schema, found.columns
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def search(shared):
        def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for part in batches.pieces(rows, text):
                out: list[list] = [[] for _ in added]
                for raw, items, spans in zip(batches.raw_texts(part.column(text)), part.column("items").to_pylist(), part.column("spans").to_pylist()):
                    words = raw.translate(PLAIN).split()
                    ranges, own = automaton.hits(words) if automaton else ([], set())
                    if spans:
                        ranges = merged([*ranges, *((s["start"], s["end"]) for s in spans)])
                    n_hit = sum(end - start for start, end in ranges)
                    values = (len(words), n_hit, sorted({*(items or ()), *(x for x in own if x is not None)}),
                              [{"start": start, "end": end} for start, end in ranges], n_hit > 0 and coverage * n_hit >= len(words))
                    for column, value in zip(out, values):
                        column.append(value)
                kept = [part.column(name) for name in part.schema.names if name not in added.names]
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()), kind, pa.bool_())
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c, t) for c, t in zip(out, kinds))], names)
        return run

    for automaton in [*_automata(benchmark, item_id, item_text, window, held)] or [None]:
        found = found.mapInArrow(search(docs.sparkSession.sparkContext.broadcast(automaton)), schema)
    return found


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def remove_spans(found: DataFrame, *, text: str = "text") -> DataFrame:
    """Cut the hit words out of the texts of contaminated rows, as :func:`find` has marked them."""

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.pieces(rows, text):
            texts = part.column(text).to_pylist()
            for i, (bad, spans) in enumerate(zip(part.column("contaminated").to_pylist(), part.column("spans").to_pylist())):
                if bad:
                    raw = texts[i].encode()
                    words = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(PLAIN))]
                    for span in reversed(spans):
                        raw = raw[:words[span["start"]][0]] + raw[words[span["end"] - 1][1]:]
                    texts[i] = raw.decode()
            yield part.set_column(part.schema.names.index(text), text, pa.array(texts, pa.string()))

    return found.mapInArrow(cut, found.schema)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document against all benchmark items; ``items_sha256`` digests the comma-joined item ids."""
    found = find(documents.read(spark, data_dir).select("doc_id", "text"), documents.read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
