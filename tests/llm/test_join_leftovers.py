"""Near-copy search leaves no copy of the texts' n-grams behind."""

from contextlib import contextmanager

from cinerank.llm import ngram_join, staging


def test_segments_are_deleted_once_groups_are_known(spark, monkeypatch):
    folders = {}

    def noted(spark, name, new_folder=staging.new_folder):
        folders[name] = new_folder(spark, name)
        return folders[name]

    monkeypatch.setattr(staging, "new_folder", noted)
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "something else")], "doc_id long, text string")
    groups = ngram_join.near_duplicates(docs)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folders["segments"])
    assert not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    assert {(r.doc_id, r.component_id) for r in groups.collect()} == {(1, 1), (2, 1), (3, 3)}


def test_only_documents_that_may_be_similar_get_segments(spark, monkeypatch):
    compared = []

    @contextmanager
    def noted(df, name, staged=ngram_join.staged):
        with staged(df, name) as table:
            if name == "segments":
                compared.append({r.doc_id for r in table.select("doc_id").distinct().collect()})
            yield table

    monkeypatch.setattr(ngram_join, "staged", noted)
    words = [f"word{i}" for i in range(300)]
    half = words[:150] + [f"other{i}" for i in range(150)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words + ["more"])), (3, " ".join(half))], "doc_id long, text string")
    groups = ngram_join.near_duplicates(docs)
    assert set().union(*compared) == {1, 2}
    assert {(r.doc_id, r.component_id) for r in groups.collect()} == {(1, 1), (2, 1), (3, 3)}
