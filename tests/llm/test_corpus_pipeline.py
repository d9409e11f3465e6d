"""The corpus pipeline over the small tables."""

from __future__ import annotations

import corpus_pipeline
from conftest import scale_dir
from resaleflow.llm import queries


def test_stages_keep_columns_and_only_drop_rows(spark, tmp_path):
    folder = scale_dir("odd")
    docs = queries.table(spark, folder, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns
        assert before * 0.7 < docs.count() <= before
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == docs.count()
    assert last.filter("not restored").count() == 0
