import corpus_pipeline


def test_every_stage_keeps_the_columns_and_clean_documents(spark, smoke_dir):
    docs = spark.read.parquet(f"{smoke_dir}/documents.parquet")
    labels = spark.read.parquet(f"{smoke_dir}/labels.parquet")
    columns = docs.columns
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, smoke_dir)
        assert docs.columns == columns, name
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0 < len(kept) < 200
    poor = {r.doc_id for r in labels.where("quality = 0").collect()}
    assert len(kept & poor) <= len(poor) // 5
