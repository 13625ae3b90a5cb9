import corpus_pipeline


def test_every_stage_takes_effect_and_keeps_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    noise = [(-1, "", None, None, 0), (-2, "123 456", "en", "x", 7)]
    docs = docs.unionByName(spark.createDataFrame(noise, docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, sf001), "test-stage")
        assert kept.columns == docs.columns
        assert 0.7 * docs.count() < kept.count() < docs.count(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_rows_are_rejected_one_by_one(spark, sf001):
    leaked = spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 100").first().text
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # Made-up rows: identifiers that are null or stand for two texts.
    rows = [(None, leaked, "en", "x", 0), (-1, leaked, "en", "x", 0), (-1, "a clean text", "en", "x", 0), (None, "a clean text", "en", "x", 0)]
    kept = corpus_pipeline.keep_texts_without_benchmark_passages(spark, spark.createDataFrame(rows, docs.schema), sf001)
    assert [(r.doc_id, r.text) for r in kept.orderBy("doc_id").collect()] == [(None, "a clean text"), (-1, "a clean text")]
