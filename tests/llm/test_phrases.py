"""Phrases that stick together, against counting them one by one on made-up texts."""

import random
import re
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from arenalytics.llm import phrases


def pieces(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def expected(rows, least, listed, longest=4):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for words in pieces(text):
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            inside = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
            if any(100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:listed])]
    return sorted(out)


def made_up_rows(seed, size=160):
    draw = random.Random(seed)
    words = ["the", "The", "new", "york", "city", "of", "a", "a", "é", "漢字", "\x1cx", "b'r", *(f"w{i}" for i in range(30))]
    glue = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", " ! "]
    phrase = lambda: draw.choice(["new york city", "as well as the", "a a a a a", draw.choice(words), draw.choice(words)])
    rows = [(i, "".join(phrase() + draw.choice(glue) for _ in range(draw.randrange(60))), draw.choice(["en", "en", "de", None])) for i in range(size)]
    return rows + [(size, None, "en"), (size + 1, "", None), (size + 2, " \n.", "xx"), (0, rows[0][1], "en")]


@pytest.mark.parametrize("seed,shard_words", [(1, 1 << 20), (2, 100), (3, 500)])
def test_phrases_equal_those_counted_one_by_one(spark, seed, shard_words):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, lang string, phrase string, n int").repartition(3)
    for listed in (2000, 5):
        found = sorted(map(tuple, phrases.collocations(docs, least=6, listed=listed, shard_words=shard_words).collect()))
        assert found == expected(rows, 6, listed)
    assert len(found) > 10


def test_a_full_bit_map_leaves_all_phrases():
    texts = [text for _, text, lang in made_up_rows(4) if text and lang == "en"]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    full = phrases.BitMap(np.full(1 << phrases.SLOTS - 3, 255, np.uint8))
    shard, = phrases.shards([batch], 1 << 20)
    index = phrases.WordIndex(shard.runs(full, full))
    found = index.extend(index.extend(index.words(), False), True)
    want = Counter(tuple(words[i:i + 3]) for text in texts for words in pieces(text) for i in range(len(words) - 2))
    assert {tuple(shard.words[i].decode() for i in own): n for *own, n in zip(*found.words, found.counts.tolist())} == want


@pytest.mark.parametrize("least", [3, 200, 1000])
def test_frequent_slots_are_those_of_all_shards_together(spark, least):
    draw = random.Random(least)
    texts = [" ".join(f"w{int(draw.expovariate(0.02))}" for _ in range(400)) for _ in range(60)]
    docs = spark.createDataFrame([("en", text) for text in texts], "lang string, text string").repartition(3)
    found = phrases.frequent_hashes(docs, None, least, 900)
    slots = Counter()
    for word, n in Counter(" ".join(texts).split()).items():
        slots[phrases.word_hash("en", word.encode()) >> 64 - phrases.SLOTS] += n
    want = {slot for slot, n in slots.items() if n >= least}
    assert set(np.flatnonzero(np.unpackbits(found.bits, bitorder="little")).tolist()) == want
    assert bool(want) == (least < 1000)


def test_longer_phrases_are_counted_in_all_shards_together(spark):
    draw = random.Random(5)
    texts = [" ".join(f"w{int(draw.expovariate(0.3))}" for _ in range(100)) for _ in range(40)]
    docs = spark.createDataFrame([("en", text) for text in texts], "lang string, text string").repartition(3)
    full = phrases.BitMap(np.full(1 << phrases.SLOTS - 3, 255, np.uint8))
    found = phrases.frequent_hashes(docs, full, 20, 500, full)
    hashed = lambda words: reduce(phrases.pair_hash, (np.array([phrases.word_hash("en", word.encode())], np.uint64) for word in words))
    split = [text.split() for text in texts]
    counts = Counter(tuple(words[i:i + k]) for words in split for k in (3, 4) for i in range(len(words) - k + 1))
    frequent = [words for words, n in counts.items() if n >= 20]
    assert {len(words) for words in frequent} == {3, 4} and all(found.holds(hashed(words))[0] for words in frequent)
    assert int(np.unpackbits(found.bits).sum()) == len(frequent)


def test_intervals_agree_in_both_directions():
    text = np.random.default_rng(1).integers(0, 5, 400)
    index = phrases.WordIndex(text)
    found = index.words()
    for length, to_left in ((2, True), (3, False), (4, True)):
        found = index.extend(found, to_left)
        want = Counter(t for i in range(len(text) - length + 1) if 0 not in (t := tuple(text[i:i + length].tolist())))
        assert dict(zip(zip(*(own.tolist() for own in found.words)), found.counts.tolist())) == want


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
