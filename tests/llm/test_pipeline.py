from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_handle_odd_rows(spark, odd, tmp_path):
    spark.createDataFrame([(4, 1), (9, 0)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, str(tmp_path)).columns == odd.columns
    first = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, odd, str(tmp_path)).collect()}
    assert first == set(range(12)) - {0, 1, 2, 10}  # no letter, no language
    single = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, odd, str(tmp_path)).collect()]
    assert 4 in single and 5 not in single and len(single) == len(set(single))


def test_whole_run(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert pieces.filter("length > 0").count() > 100


def test_near_duplicates_with_reused_and_missing_ids_lose_no_text(spark, tmp_path):
    texts = ["the cat sat on the mat all day", "rain fell over seven quiet hills", "bread and salt were on the table", "ships left the harbour at noon"]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[3]), (7, texts[0])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(kept.collect(), key=lambda r: r.text) == sorted(rows[:4], key=lambda r: r[1])


def test_documents_without_any_language_label_stay(spark, odd, tmp_path):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, str(tmp_path)).collect()}
    assert kept == set(range(12)) - {0, 1, 2, 10}
