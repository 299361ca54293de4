"""Dashboard figures that are kept up to date as deliveries arrive.

The figures count the current record of each school and census year.  A batch
of deliveries is compared with the current records of its census years.  What
it changes is stored: the new record, and the one it replaces.  The figures
then lose the old records' groups and gain the new ones', so no earlier
delivery is read again.  A record that is older than the current one changes
nothing, which makes the order of batches irrelevant.

Changes and figures of a batch become visible together, under the batch's
name; a batch that was counted already is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.records import RECEIVED, SCHOOL_YEAR_KEY, current_records
from starmart.plans.star_releases import received_year
from starmart.session import new_run_dir
from starmart.sources.releases import add_release, batch_path, batches, read_batches
from starmart.sources.tables import read_table

#: Each figure with the columns its schools are grouped by.
FIGURES = {
    "total": (),
    "region": ("CO_REGIAO",),
    "dependency": ("TP_DEPENDENCIA",),
    "computers": ("NU_COMPUTADOR",),
    "internet": ("IN_INTERNET",),
    "municipality": ("CO_MUNICIPIO",),
    "region_dependency": ("CO_REGIAO", "TP_DEPENDENCIA"),
}
_GROUPS = list(dict.fromkeys(c for columns in FIGURES.values() for c in columns))
_CELL = ["figure", "NU_ANO_CENSO", "code", "code_2"]


def _cells(record: str, change: int) -> Column:
    """The groups that a record counts in, each with the ``change`` to its number of schools."""
    codes = [[*(F.col(f"{record}.{c}") for c in columns), *[F.lit(None).cast("int")] * 2][:2] for columns in FIGURES.values()]
    made = [F.struct(F.lit(f).alias("figure"), c[0].alias("code"), c[1].alias("code_2"), F.lit(change).cast("long").alias("n_schools")) for f, c in zip(FIGURES, codes)]
    return F.when(F.col(record).isNotNull(), F.array(*made)).otherwise(F.array().cast("array<struct<figure:string,code:int,code_2:int,n_schools:bigint>>"))


def _changes(new: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Records of ``new`` that replace the current ones, with the values replaced (null: a new school-year)."""
    after = current_records(new, [*SCHOOL_YEAR_KEY, RECEIVED, *_GROUPS])
    after = after.select(*SCHOOL_YEAR_KEY, RECEIVED, F.struct(*_GROUPS).alias("after"))
    if earlier is None:
        return after.withColumn("before", F.lit(None).cast(after.schema["after"].dataType))
    # One value for each census year of the batch; other years' records aren't read.
    years = [r[0] for r in after.select("NU_ANO_CENSO").distinct().collect()]
    known = earlier.where(F.col("NU_ANO_CENSO").isin(years)).groupBy(*SCHOOL_YEAR_KEY)
    known = known.agg(F.max(RECEIVED).alias("__received"), F.max_by("after", RECEIVED).alias("before"))
    joined = after.join(known, list(SCHOOL_YEAR_KEY), "left")
    newer = F.col("__received").isNull() | (F.col(RECEIVED) > F.col("__received"))
    return joined.where(newer).drop("__received")


def count_batch(deliveries: DataFrame, target: str, name: str) -> bool:
    """Bring the figures in ``target`` up to date with a batch; False if it was counted before."""
    spark = deliveries.sparkSession

    def write(batch: str) -> tuple[list[str], int]:
        earlier = batches(spark, target)
        changes_path = batch_path(target, "changes", batch)
        known = read_batches(spark, target, "changes", earlier) if earlier else None
        _changes(deliveries, known).write.partitionBy("NU_ANO_CENSO").parquet(changes_path)
        # Without changes there is no partition to take the year from.
        kind = deliveries.select("NU_ANO_CENSO", F.struct(*_GROUPS).alias("after"), F.struct(*_GROUPS).alias("before")).schema
        changes = spark.read.schema(kind).parquet(changes_path)
        cells = changes.select("NU_ANO_CENSO", F.explode(F.concat(_cells("after", 1), _cells("before", -1))).alias("c"))
        cells = cells.select("c.figure", "NU_ANO_CENSO", "c.code", "c.code_2", "c.n_schools")
        if earlier:
            cells = cells.unionByName(read_batches(spark, target, "figures", earlier[-1:]).drop("batch"))
        counted = cells.groupBy(*_CELL).agg(F.sum("n_schools").alias("n_schools")).where("n_schools != 0")
        counted.write.parquet(batch_path(target, "figures", batch))
        return ["changes", "figures"], 0

    return add_release(spark, target, name, write)


def running_figures(spark: SparkSession, target: str) -> DataFrame:
    """The stored figures: figure, NU_ANO_CENSO, code, code_2, n_schools."""
    return read_batches(spark, target, "figures", batches(spark, target)[-1:]).select(*_CELL, "n_schools")


def run_dashboard_running_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the deliveries of one calendar year after the other, and return the final figures."""
    target = new_run_dir(spark, "running_figures")
    records = received_year(read_table(spark, tables_dir, "school_year"))
    for (year,) in sorted(map(tuple, records.select("received_year").distinct().collect())):
        count_batch(records.where(F.col("received_year") == year), target, str(year))
    return running_figures(spark, target)


_CODE = lambda columns, i: columns[i] if len(columns) > i else "CAST(NULL AS INT)"
DASHBOARD_RUNNING_FIGURES_SQL = """
WITH latest AS (
  SELECT * FROM school_year
  QUALIFY row_number() OVER (PARTITION BY CO_ENTIDADE, NU_ANO_CENSO ORDER BY DT_RECEBIMENTO DESC) = 1
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{figure}' AS figure, NU_ANO_CENSO, {_CODE(columns, 0)} AS code, {_CODE(columns, 1)} AS code_2, "
    "count(*) AS n_schools FROM latest GROUP BY ALL"
    for figure, columns in FIGURES.items()
)
