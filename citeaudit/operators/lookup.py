"""Rating codes and the source lookup that citation matching joins against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeaudit import params
from citeaudit.functions.status import is_valid_status, status_code


class InvalidCatalogError(ValueError):
    """A catalog holds a status outside the rating scale, or a missing source."""


def catalog_problems(catalog: DataFrame, codes: dict[str, int] | None = None,
                     check_source: bool = True) -> DataFrame:
    """Rows that would stop a run, with `problem` in the order null, unknown status, missing source."""
    codes = codes or params.STATUS_CODES
    labels = list(codes)
    near = F.lit(None).cast("string")
    for label in labels:
        near = F.when(F.lower(F.trim(F.col("status"))) == label.lower(), F.lit(label)).otherwise(near)
    problem = (F.when(F.col("status").isNull(), "null_status")
               .when(~F.col("status").isin(labels), "unknown_status"))
    if check_source:
        problem = problem.when(F.col("source").isNull() | (F.col("source") == ""), "missing_source")
    return (catalog.withColumn("problem", problem)
            .where(F.col("problem").isNotNull())
            .withColumn("near_label", near))


def validate_catalog(catalog: DataFrame, codes: dict[str, int] | None = None,
                     check_source: bool = True, show: int = 200) -> None:
    """Fail, naming the offending rows, when any row has a bad status or source.

    Of more than `show` such rows the others are counted; `catalog_problems` lists them all.

    Runs one job over the (small) catalog before anything is counted.
    """
    bad = catalog_problems(catalog, codes, check_source)
    rows = bad.select("list_id", "row_pos", "source", "status", "problem").limit(show).collect()
    if rows:
        listed = "; ".join(f"list {r.list_id} row {r.row_pos} source={r.source!r} status={r.status!r} ({r.problem})"
                           for r in rows)
        if len(rows) == show:
            listed += f"; {bad.count()} rows in all"
        raise InvalidCatalogError(f"catalog rows outside the rating scale: {listed}")


def status_label_audit(rating_rows: DataFrame) -> DataFrame:
    """Every catalog export row whose status or source would stop a run, without failing."""
    return catalog_problems(rating_rows).select("list_id", "row_pos", "status", "source", "problem", "near_label")


def encode_status(catalog: DataFrame, list_id: int | None = params.CATALOG_LIST_ID,
                  codes: dict[str, int] | None = None, validate: bool = True) -> DataFrame:
    """Add `category`, the code of each row's status; fail on any label outside the scale."""
    if list_id is not None:
        catalog = catalog.where(F.col("list_id") == list_id)
    if validate:
        validate_catalog(catalog, codes, check_source=False)
    return catalog.select("list_id", "row_pos", "source", "status",
                          status_code(F.col("status"), codes).alias("category"))


def source_lookup(coded: DataFrame) -> DataFrame:
    """One row per (list_id, exact source): id and category of its last row, first position.

    `coded` holds `list_id, row_pos, source, category`.
    """
    return (coded.groupBy("list_id", "source")
            .agg(F.max("row_pos").cast("int").alias("source_id"),
                 F.max_by("category", "row_pos").cast("int").alias("category"),
                 F.min("row_pos").cast("int").alias("first_pos")))


def load_rated_sources(rating_rows: DataFrame, list_id: int = params.CATALOG_LIST_ID,
                       codes: dict[str, int] | None = None) -> DataFrame:
    """Validated lookup of one exported catalog: `list_id, source, source_id, category, first_pos`."""
    catalog = rating_rows.where(F.col("list_id") == list_id)
    validate_catalog(catalog, codes, check_source=True)
    return source_lookup(catalog.select("list_id", "row_pos", "source",
                                        status_code(F.col("status"), codes).alias("category")))


def build_source_lookup(catalog: DataFrame, list_ids: list[int] | None = None,
                        codes: dict[str, int] | None = None) -> DataFrame:
    """Validated lookup per list of built catalogs (see `operators.catalog.build_catalog`)."""
    if list_ids is not None:
        catalog = catalog.where(F.col("list_id").isin(list_ids))
    validate_catalog(catalog, codes, check_source=True)
    return source_lookup(catalog.select("list_id", "row_pos", "source",
                                        status_code(F.col("status"), codes).alias("category")))
