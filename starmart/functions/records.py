"""Record-level helpers shared by the census reports."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)

_FIXED_WIDTH = (
    BooleanType, ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DateType, TimestampType,
    TimestampNTZType,
)

# A school-year record is identified by school and census year; revisions of
# it differ by reception time.
SCHOOL_YEAR_KEY = ("CO_ENTIDADE", "NU_ANO_CENSO")
RECEIVED = "DT_RECEBIMENTO"


def current_records(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    key: Sequence[str] = SCHOOL_YEAR_KEY,
    version: str = RECEIVED,
) -> DataFrame:
    """One current record per ``key``: the values of its latest ``version``.

    Rows tied on the latest version are exact copies, so any of them stands
    for the group.  One aggregation whose map side combines repeated rows
    before the shuffle, so a key holding a large share of the rows (a burst
    of re-deliveries) costs one row per map task, not one group in one task.
    When every wanted column is fixed-width, each is ``max_by(column,
    version)`` (a hash aggregation); otherwise the row is taken whole as
    ``max(struct(version, ...))``, one buffer per group.  ``columns`` limits
    the output to what the caller needs (column pruning).
    """
    key = list(key)
    order = list(columns) if columns is not None else list(df.columns)
    for k in reversed(key):
        if k not in order:
            order.insert(0, k)
    values = [c for c in order if c not in key and c != version]
    fixed = all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in values)
    if fixed:
        aggs = [F.max_by(F.col(c), F.col(version)).alias(c) for c in values]
        if version in order:
            aggs.append(F.max(F.col(version)).alias(version))
        out = df.groupBy(*key).agg(*aggs)
    else:
        latest = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in values])).alias("__r")
        out = df.groupBy(*key).agg(latest).select(*key, "__r.*")
    return out.select(*order)
