"""The corpus pipeline on a table with nulls and repeats."""

import corpus_pipeline


def test_stages_keep_their_columns_and_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    n = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert 0.8 * n < docs.count() < n


def test_run_gives_ids_once_for_each_document(spark, odd_dir):
    ids = corpus_pipeline.run(spark, odd_dir)
    assert ids.select("doc_id").distinct().count() == ids.count() > 0
    assert ids.where("size(ids) = 0").count() == 0


def test_texts_with_letters_stay_without_any_language(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "漢字", None), (3, None, None), (4, "12 %", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_short_documents_outlive_a_shared_notice(spark):
    notice = " ".join(f"n{i}" for i in range(60))
    docs = spark.createDataFrame([(1, notice), (2, f"own words\n{notice}"), (3, notice)], "doc_id long, text string")
    assert {tuple(r) for r in corpus_pipeline.without_repeats(spark, docs, "").collect()} == {(1, notice), (2, "own words")}


def test_one_of_several_rows_with_one_id_stays(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (2, "other"), (None, "no id"), (None, "no id"), (3, "b"), (3, "a")], "doc_id long, text string")
    found = corpus_pipeline.without_copies(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=str) == [(1, "same text"), (2, "other"), (3, "a"), (None, "no id"), (None, "no id")]
