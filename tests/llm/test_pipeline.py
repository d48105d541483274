import os

import pytest

import corpus_pipeline


@pytest.fixture
def folder(spark, tmp_path):
    """Invented documents: a good one, copies of it, one with a benchmark item, and odd rows."""
    words = [f"{a}{b}" for a in "bcdfghklmn" for b in ("ana", "ilo", "uter", "esk")]
    good = " ".join(words[i * 7 % 40] + words[i * 11 % 37] for i in range(120))
    item = " ".join(words[:20])
    rows = [
        (1, good, "en", "a", 1), (2, good, "en", "a", 1), (3, good.replace("b", "B"), "en", "a", 1),
        (4, " ".join(reversed(good.split())) + " " + item, "en", "b", 1), (5, None, None, None, None), (6, "short", "en", "b", 5),
        (7, " ".join(sorted(good.split())), "fr", "b", 1),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_works_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(folder, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 3, 4, 7], [1, 2, 3, 4, 7], [1, 2, 4, 7], [1, 2, 7]]
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {1, 2, 7}
