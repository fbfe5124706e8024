"""Rating labels to codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeaudit import params

STATUS_LABELS = list(params.STATUS_CODES)


def status_code(status: Column, codes: dict[str, int] | None = None) -> Column:
    """Code of an exact rating label, null for any other label (callers validate)."""
    codes = codes or params.STATUS_CODES
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in codes.items()))
    return F.element_at(mapping, status).cast("int")


def is_valid_status(status: Column, codes: dict[str, int] | None = None) -> Column:
    codes = codes or params.STATUS_CODES
    return status.isNotNull() & status.isin(list(codes))
