"""Classifiers on held-out rows, neighbour search and host trust."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from arenalytics.llm import neighbours, quality, toxicity, trust


def test_toxic_documents_and_their_words(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    field = toxicity.fit(docs, labels.where(~toxicity.held_out()))
    found = toxicity.tag(docs, field).join(labels.where(toxicity.held_out()), "doc_id").toPandas()
    flagged = found["score"] >= toxicity.TOXIC
    assert (found["toxic"][flagged] == 1).mean() > 0.9 and found["toxic"][~flagged].mean() < 0.12
    first = found[flagged].iloc[0]
    assert {first["text"][s["start"]:s["end"]].lower().encode() for s in first["spans"]} <= field.words.keys()
    odd = toxicity.tag(spark.createDataFrame([(None,), ("",)], "text string"), field).collect()
    assert all(r.score < toxicity.TOXIC and r.spans == [] for r in odd)


def test_rare_words_in_a_fixed_phrase_are_learnt(spark):
    """Made-up texts: 4 of 600 toxic ones have an insult of their own, always after the same word; 100 are copies with a name."""
    filler = lambda i: " ".join(f"w{(i * 7 + k * k) % 97}" for k in range(20))
    said = lambda i: "you utter blorg" if i < 4 else "you grumf"
    texts = [(i, f"{filler(i)} {said(i)} {filler(i + 1)}", 1) for i in range(500)] + [(i, "grumf says the mayor of Plimton", 1) for i in range(500, 600)]
    texts += [(i, f"{filler(i)} {filler(i + 3)}", 0) for i in range(600, 6000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    field = toxicity.fit(docs, docs.select("doc_id", "toxic"), sample=1000)
    assert field.words.keys() >= {b"blorg", b"grumf"} and b"plimton" not in field.words
    scores = {r.doc_id: r.score for r in toxicity.tag(docs.where("doc_id IN (0, 10, 700)"), field).collect()}
    assert scores[0] >= toxicity.TOXIC and scores[10] >= toxicity.TOXIC > scores[700]


def test_marginals_equal_those_of_every_tagging():
    """A run of other words, passed by a power of one matrix, weighs the same as word by word."""
    field = toxicity.Field({b"x": 1}, np.array([-2.0, 1.5]), np.array([[0.3, -0.4], [0.2, 0.6]]))
    words, sums = [0, 1, 0, 0, 1], np.zeros((5, 2))
    for tags in np.ndindex(*[2] * 5):
        weight = sum(field.moves[a, b] + b * field.tags[w] for a, b, w in zip((0, *tags), tags, words))
        for i, tag in enumerate(tags):
            sums[i, tag] += np.exp(weight)
    assert field.chances([1, 4], [1, 1], 5) == pytest.approx((sums[:, 1] / sums.sum(1))[[1, 4]])


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    weights = quality.fit(docs, labels.where("doc_id % 4 <> 1"))
    found = quality.score(docs, weights).join(labels.where("doc_id % 4 = 1"), "doc_id")
    assert found.where((F.col("score") >= quality.KEEP) == (F.col("quality") == 1)).count() >= 0.95 * found.count()
    odd = spark.createDataFrame([(1, None, None, "a"), (2, "", "s", None), (2, "", "s", None)], "doc_id long, text string, source string, lang string")
    assert quality.score(odd, weights).count() == 3


def test_small_sites_shrink_further(spark):
    """Two made-up sites of equally bad documents: the one with more of them moves further from the rest."""
    good, bad = "A plain line of words that reads well enough.", "$$$ %%% ### 123 !!! ***"
    rows = [(i, good, "a") for i in range(60)] + [(i, bad, "b") for i in range(100, 140)] + [(200, bad, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    weights = quality.fit(docs, docs.select("doc_id", (F.col("text") == good).cast("int").alias("quality")))
    sites = {r.doc_id: r.site_score for r in quality.score(docs, weights).collect()}
    assert sites[0] > sites[200] > sites[100]


def test_neighbours_equal_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(900, 6)).round(1)
    points[100:160] = points[100]  # ties
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [
        (1000, None), (1100, [0.0] * 6), (1200, [float("nan")] * 6), (1300, [None] * 6), (1400, []), (1500, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id % 100 = 0")
    found = neighbours.nearest(vectors, asked, shard=300, block=4).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 900, 100):
        away = np.sqrt(((points - points[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(900), away)) if i != q][:10]
        expected += [(q, rank, i, away[i]) for rank, i in enumerate(order, 1)]
    assert [tuple(r) for r in found] == expected
    relaxed = {(r.query_id, r.vec_id) for r in neighbours.nearest(vectors, asked, relax=1.3).collect()}
    assert len(relaxed & {(q, i) for q, _, i, _ in expected}) >= 0.8 * len(expected)
    assert neighbours.nearest(vectors.where("vec_id < 0"), asked).count() == 0


def test_verdicts_follow_rules_then_links(spark):
    link = lambda host: f'<a href="https://{host}/">x</a>'
    pages = spark.createDataFrame([
        (0, None, None), (1, "no address", ""), (2, "http://A.Example.org/es/1?q", None), (3, "http://example.org/x#y", link("friend.net")),
        (4, "http://shop.com/de/1", None), (5, "http://friend.net/1", None), (6, "https://foe.net/a/b?c", link("shop.com")),
        (7, "http://org", None), (8, "ftp://notorg/fr/", None), (8, "ftp://notorg/fr/", None)], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in trust.judge(pages, trust.RULES).collect()}
    assert found == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.example.org", "/es/1", "example.org/es/", "block"),
        3: ("example.org", "/x", "org/", "allow"), 4: ("shop.com", "/de/1", "com/de/", "block"), 5: ("friend.net", "/1", None, "allow"),
        6: ("foe.net", "/a/b", None, "block"), 7: ("org", "", None, "allow"), 8: ("notorg", "/fr/", None, "allow")}


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    """Made-up hosts, each with a link to the next; only the last one leads to a blocked page."""
    hosts = [f"h{i}.net" for i in range(18)] + ["shop.com"]
    rows = [(i, f"http://{host}/de/1", f'<a href="http://{after}/">x</a>') for i, (host, after) in enumerate(zip(hosts, [*hosts[1:], ""]))]
    found = trust.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), trust.RULES)
    assert {r.verdict for r in found.collect()} == {"block"}


def test_repeated_vectors_count_once(spark):
    points = [(i, [float(i), 1.0]) for i in range(12)]
    rows = spark.createDataFrame(points * 2 + points[:1] * 5, "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, rows.where("vec_id = 0"), 4).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(i, i, float(i)) for i in range(1, 5)]
