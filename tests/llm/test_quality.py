"""The quality classifier on held-out labels and on rows made up for the tests."""

import zlib

from citeaudit.llm import quality


def test_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = quality.document_quality(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and 0 <= r.score <= 1 for r in rows)
    for label in (0, 1):
        own = [r.predicted == label for r in rows if r.quality == label]
        assert len(own) > 100 and sum(own) > 0.97 * len(own)


def test_odd_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (3, "x " * 300_000), (3, "x"), (5, "\x00")], "doc_id long, text string")
    docs.selectExpr("*", "1 trusted", "2 quality", "3 score").write.parquet(f"{tmp_path}/documents.parquet")
    for n, labels in enumerate([[], [(1, 1), (1, 0), (2, None), (None, 1)], [(1, 1), (2, 1), (3, 0)]]):
        known = spark.createDataFrame([(*r, "y") for r in labels], "doc_id long, quality int, text string")
        known.write.mode("overwrite").parquet(f"{tmp_path}/labels.parquet")
        got = quality.document_quality(spark, str(tmp_path)).collect()
        assert len(got) == 6 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got), n
    assert quality.train(docs.limit(0), known.limit(0)).score(quality.features("")[None]).shape == (1,)
