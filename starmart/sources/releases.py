"""Tables published in releases that appear whole or not at all.

A release adds one batch of files to some tables of a folder, each under
``<table>/batch=<name>``, and becomes visible with one row in the release log,
written last as a single file.  Readers take the batches that the log names,
so a stop halfway leaves the previous release in force, and what it left
behind is never read.  A release either adds to the ones before it or, if it
is ``whole``, stands for itself.  No release changes files of another, so
earlier ones stay readable.

A release may also replace partitions of earlier batches by files of its own,
as joining small files does; readers of that release skip the old ones.

One job at a time publishes to a folder; any number may read it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.parquet import read_if_exists

_LOG = (
    "number long, release string, batch string, tables array<string>, whole boolean, last_id long, "
    "partition string, replaced map<string,array<string>>"
)


@dataclass(frozen=True)
class Release:
    """A row of the release log.

    ``last_id`` is the largest row number given so far.  ``replaced`` maps
    earlier batches to the values of the ``partition`` column that this
    release holds in their place (as text, empty for null).
    """

    number: int
    release: str
    batch: str
    tables: list[str]
    whole: bool = False
    last_id: int = 0
    partition: str | None = None
    replaced: dict[str, list[str]] = field(default_factory=dict)


def batch_path(root: str, table: str, batch: str) -> str:
    return f"{root}/{table}/batch={batch}"


def releases(spark: SparkSession, root: str) -> list[Release]:
    """All releases of a folder, oldest first."""
    log = read_if_exists(spark, f"{root}/releases", _LOG)
    return [] if log is None else [Release(*row) for row in log.orderBy("number").collect()]


def record_releases(spark: SparkSession, root: str, new: list[Release]) -> None:
    """Make batches that lie complete in storage visible, all at once."""
    rows = spark.createDataFrame([astuple(r) for r in new], _LOG)
    rows.coalesce(1).write.mode("append").parquet(f"{root}/releases")


def add_release(
    spark: SparkSession,
    root: str,
    release: str,
    write: Callable[[str], tuple[list[str], int]],
    whole: bool = False,
    partition: str | None = None,
    replaced: dict[str, list[str]] | None = None,
) -> bool:
    """Publish ``release``, unless there is one of that name.

    ``write`` gets the name of the new batch, writes and checks its files, and
    returns the tables written and the largest row number.  If it fails,
    nothing is published.  Returns whether there is a new release.
    """
    done = releases(spark, root)
    if any(r.release == release for r in done):
        return False
    batch = f"b{uuid.uuid4().hex}"
    tables, last_id = write(batch)
    record_releases(spark, root, [Release(len(done) + 1, release, batch, tables, whole, last_id, partition, replaced or {})])
    return True


def batches(spark: SparkSession, root: str, release: str | None = None) -> list[Release]:
    """The releases whose batches make up ``release`` (by default the latest), oldest first."""
    log = releases(spark, root)
    if release is not None:
        places = [i for i, r in enumerate(log) if r.release == release]
        if not places:
            raise ValueError(f"no release {release!r} in {root}")
        log = log[: places[0] + 1]
    first = max((i for i, r in enumerate(log) if r.whole), default=0)
    return log[first:]


def read_batches(spark: SparkSession, root: str, table: str, of: list[Release]) -> DataFrame:
    """Rows of ``table`` in the batches of some releases, with their ``batch``."""
    paths = [batch_path(root, table, r.batch) for r in of if table in r.tables]
    rows = spark.read.option("basePath", f"{root}/{table}").parquet(*paths)
    for release in of:
        if release.replaced and table in release.tables:
            value = F.coalesce(F.col(release.partition).cast("string"), F.lit(""))
            for batch, values in release.replaced.items():
                rows = rows.where((F.col("batch") != batch) | ~value.isin(values))
    return rows
