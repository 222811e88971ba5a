import corpus_pipeline


def test_stages_keep_the_columns_and_follow_each_other(spark, sf001, tokenizer_file):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf001)
        assert left.schema.names == docs.schema.names, name
        docs = corpus_pipeline.write_table(left, corpus_pipeline.fresh_path(spark, "stage-test"))
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.6 * counts[0]
    assert corpus_pipeline.run(spark, sf001).count() == counts[4]
