"""The stages together, over the sample tables and over odd rows made up for the test."""

import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parents[2]))
import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages(spark, data_dir, folder, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, f"{data_dir}/{folder}").write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        sizes.append(docs.count())
        assert i == 4 or docs.columns == columns
    read = lambda i: {r.doc_id: r.text for r in spark.read.parquet(f"{tmp_path}/{i}").collect()}
    good, single, cut, clean = map(read, range(4))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir}/{folder}/labels.parquet").collect()}
    wrong = [d for d, q in labels.items() if q is not None and d is not None and (d in good) != (q == 1)]
    assert len(wrong) <= 0.02 * len(labels)
    assert 0.7 * len(good) < len(single) < len(good)
    assert set(cut) <= set(single) and len("".join(t or "" for t in cut.values())) < len("".join(t or "" for t in single.values()))
    assert clean.keys() == cut.keys() and not any('token = "' in (t or "") for t in clean.values())
    places = {}
    for r in docs.collect():
        assert len(r.ids) == 4 * r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {r.doc_id for r in docs.collect()} == set(clean)
    assert all(sum(n for _, n in p) <= 1024 for p in places.values())


def test_no_documents(spark, data_dir, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_columns_with_clashing_names_stay(spark, data_dir, tmp_path):
    names = ["found", "fp", "component", "component_id", "key", "name", "start", "open", "copies", "score", "Found_"]
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    docs = docs.select("*", *(F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert all(r[n] == f"{n}{r.doc_id}" for r in docs.collect() for n in names)
    spark.conf.set(setting, before)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0 and spark.conf.get(setting) == before
