"""Intermediate tables: which are deleted, and which stay."""

from pathlib import Path
from citeaudit.runtime import checkpoint_root, discard, materialize


def folders(spark):
    return set(Path(checkpoint_root(spark).removeprefix("file:")).glob("citeaudit-*"))


def test_only_written_tables_are_deleted(spark, tmp_path):
    before = folders(spark)
    given = str(tmp_path / "given")
    spark.range(5).write.parquet(given)
    table = materialize(spark.read.parquet(given))
    assert len(folders(spark) - before) == 1
    discard(spark.read.parquet(given))
    discard(table.where("id > 1"))
    assert table.count() == 5 and spark.read.parquet(given).count() == 5
    discard(table)
    discard(table)
    assert folders(spark) == before
