"""Words that mark toxic texts, against counting them text by text on made-up rows."""

import random
from math import log

import pytest

from arenalytics.llm import toxicity


def made_up_texts():
    """Made-up texts by key, of which a third are unlabelled, and labels; "zork" and "blat" stand for insults."""
    draw = random.Random(5)
    texts, labels = {}, []
    for key in range(360):
        toxic = key % 6 == 1
        words = [f"w{draw.randrange(40)}" for _ in range(30)]
        if toxic or key == 2:
            words[draw.randrange(30)] = draw.choice(["Zork!", "blat"])
        texts[key] = " ".join(words)
        if key % 3:
            labels.append((key, toxic))
    return {**texts, 1000: "", 1001: None}, [*labels, labels[0], labels[3], (1000, False), (5000, True)]


def expected(texts, labels):
    found = {True: [], False: []}
    for key, toxic in labels:
        if texts.get(key) is not None:
            found[toxic].append(texts[key].lower().replace("!", " ").split())
    n_toxic, n_clean = len(found[True]), len(found[False])
    share, out = n_toxic / (n_toxic + n_clean), {}
    for word in {word for words in found[True] for word in words}:
        having = [words for words in found[True] if word in words]
        last = lambda words: len(words) - 1 - words[::-1].index(word)
        toxic = min(len(having), len({words[(last(words) - toxicity.BEYOND_PHRASE) % len(words)] for words in having}))
        clean = sum(word in words for words in found[False])
        odds = log((toxic + 0.5) / (n_toxic + 1)) - log((clean + 0.5) / (n_clean + 1))
        ratio = 2 * (toxic * log(toxic / (toxic + clean) / share) + (clean and clean * log(clean / (toxic + clean) / (1 - share))))
        if toxic >= toxicity.LEAST_TEXTS and odds > log(20) and ratio >= toxicity.SIGNIFICANT:
            out[word.encode()] = odds
    return out, share


@pytest.mark.parametrize("limit", [1000, 9])
def test_words_equal_those_counted_text_by_text(spark, limit):
    """A low limit makes several blocks of words."""
    texts, labels = made_up_texts()
    words, share = toxicity.offensive_words(spark.createDataFrame(list(texts.items()), "key long, text string").repartition(3),
                                            spark.createDataFrame(labels, "key long, toxic boolean"), limit)
    want, want_share = expected(texts, labels)
    assert {b"zork", b"blat"} == want.keys() == words.keys()
    assert words == pytest.approx(want) and share == pytest.approx(want_share)


def test_without_labels_or_texts_every_score_is_alike(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for known_docs, known_labels in ((docs, labels), (docs, labels.where("false")), (docs.where("false"), labels)):
        field = toxicity.fit(known_docs, known_labels)
        first, second = toxicity.tag(docs, field).collect()
        assert first.score == second.score < toxicity.TOXIC and first.spans == second.spans == []
    assert toxicity.tag(docs.where("false"), field).count() == 0
