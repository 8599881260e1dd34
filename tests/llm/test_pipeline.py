"""The corpus pipeline as a whole, on invented rows."""

import pyarrow as pa

import corpus_pipeline


def test_stages_get_few_texts_at_once(spark, monkeypatch):
    def counted(spark, docs, tables_dir):
        return docs.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([len(b)])], ["n"]) for b in batches), "n long")

    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    monkeypatch.setattr(corpus_pipeline, "table", lambda *_: spark.range(0, 5000, 1, 1))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("counted", counted)])
    sizes = [r.n for r in corpus_pipeline.run(spark, "").collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 1000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual
