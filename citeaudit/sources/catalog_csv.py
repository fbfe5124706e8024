"""The catalog CSV hand-off: one CSV file per rating list, rows in catalog order.

Fields may hold commas, quotes and newlines, so both directions quote with
`"` and escape quotes by doubling, read multi-line records and never trim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeaudit import schemas

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_catalog_csv(catalog: DataFrame, path: str) -> None:
    """Write one CSV per list under `path/list_id=N/`, six columns, header, row_pos order.

    The rows of one list go to one task and are sorted there; a catalog is a
    curated list of at most a few thousand rows per list.
    """
    (catalog
     .repartition("list_id")
     .sortWithinPartitions("list_id", "row_pos")
     .select("list_id", *schemas.CATALOG_CSV_COLUMNS)
     .write.mode("overwrite")
     .options(**_CSV_OPTIONS)
     .option("quoteAll", "false")
     .partitionBy("list_id")
     .csv(path))


def read_catalog_csv(spark: SparkSession, path: str, list_id: int | None = None) -> DataFrame:
    """Read a catalog CSV back with zero-based `row_pos` in file order.

    A multi-line CSV file is read whole by one task, so numbering by
    `monotonically_increasing_id` before any shuffle follows the file order.
    """
    df = spark.read.schema(schemas.CATALOG_CSV).options(**_CSV_OPTIONS).csv(path)
    df = df.withColumn("_file", F.input_file_name()).withColumn("_seq", F.monotonically_increasing_id())
    w = Window.partitionBy("_file").orderBy("_seq")
    df = df.withColumn("row_pos", (F.row_number().over(w) - 1).cast("bigint"))
    if list_id is not None:
        df = df.withColumn("list_id", F.lit(list_id).cast("bigint"))
    return df.drop("_file", "_seq")
