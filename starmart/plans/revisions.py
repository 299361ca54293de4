"""Revised records: merged into a published table, logged value by value, and followed through the years."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.records import RECEIVED, SCHOOL_YEAR_KEY, current_records
from starmart.operators.keys import number_rows
from starmart.plans.appends import replace_partitions
from starmart.plans.quality_jobs import SCHOOL_YEAR_COLUMNS
from starmart.session import broadcast_if_small, checkpoint_dir, new_run_dir
from starmart.sources.tables import read_table
from starmart.sources.parquet import read_if_exists

SCHOOL, YEAR = SCHOOL_YEAR_KEY
_NOT_COMPARED = (SCHOOL, YEAR, "NO_ARQUIVO", RECEIVED)


def _matched(df: DataFrame, keys: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """Rows of ``df`` with (``left_semi``) or without (``left_anti``) their equal in ``keys``, NULL equal to NULL."""
    equal = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__k_{c}")) for c in columns])
    return df.join(keys.toDF(*[f"__k_{c}" for c in columns]), equal, how)


def merge_revisions(df: DataFrame, target: str) -> DataFrame:
    """Merge delivered records into the tables at ``target``; return the log of changed values.

    ``versions`` keeps every version of a school-year once (rows equal in
    school, year and reception time are copies), ``published`` the latest one,
    and ``changes`` a row for each value that differs from the version before.
    Only versions not seen before are added; then the delivered census years
    are derived anew and replace their old partitions.  So merging rows again,
    also after a stop at any point, changes nothing, and a version that arrives
    late takes its place between those around it.

    Few records are ever revised, so the versions that a later one supersedes
    are found from the key columns alone, and only revised records are moved
    to be compared.
    """
    spark, columns = df.sparkSession, df.columns
    key = [SCHOOL, YEAR, RECEIVED]
    known = read_if_exists(spark, f"{target}/versions", df.schema)
    fresh = df.dropDuplicates(key)
    if known is not None:
        fresh = _matched(fresh, known.select(key), key, "left_anti")
    fresh.write.mode("append").partitionBy(YEAR).parquet(f"{target}/versions")

    years = [r[0] for r in df.select(YEAR).distinct().collect()]  # one value for each census year
    versions = spark.read.schema(df.schema).parquet(f"{target}/versions").where(F.col(YEAR).isin(years))
    in_order = Window.partitionBy(SCHOOL, YEAR).orderBy(RECEIVED)
    followed = versions.select(*key, F.lead(F.lit(True)).over(in_order).alias("__followed"))
    checkpoint_dir(spark)
    superseded = followed.where("__followed").select(*key).checkpoint()
    n_superseded = superseded.count()
    published = _matched(versions, broadcast_if_small(superseded, n_superseded), key, "left_anti")
    replace_partitions(published.select(*columns), f"{target}/published", YEAR)

    compared = [c for c in columns if c not in _NOT_COMPARED]
    revised = broadcast_if_small(superseded.select(SCHOOL, YEAR).distinct(), n_superseded)
    before = F.lag(F.struct(*compared)).over(in_order)
    pairs = _matched(versions, revised, [SCHOOL, YEAR], "left_semi").withColumn("__before", before).where(F.col("__before").isNotNull())
    changed = [
        F.when(
            ~F.col(c).eqNullSafe(F.col(f"__before.{c}")),
            F.struct(
                F.lit(c.upper()).alias("column_name"),
                F.col(f"__before.{c}").cast("string").alias("old_value"),
                F.col(c).cast("string").alias("new_value"),
            ),
        )
        for c in compared
    ]
    changes = pairs.select(*key, F.explode(F.array_compact(F.array(*changed))).alias("c")).select(*key, "c.*")
    replace_partitions(changes, f"{target}/changes", YEAR)
    return spark.read.schema(changes.schema).parquet(f"{target}/changes").select(changes.columns)


#: What makes a new version of a school when it changes from one census to the next.
TRACKED = ("NO_ENTIDADE", "CO_MUNICIPIO", "TP_DEPENDENCIA", "TP_LOCALIZACAO", "TP_SITUACAO_FUNCIONAMENTO")


def school_dimension_history(df: DataFrame, target: str) -> DataFrame:
    """Build the school dimension with one row for each state that a school was in.

    Writes ``DIM_ESCOLA`` and, for each current record, the id of its version
    (``record_versions``: school, year, id).  Names are compared in upper case
    with single spaces.  Returns the dimension.
    """
    spark = df.sparkSession
    name = F.upper(F.trim(F.regexp_replace("NO_ENTIDADE", " +", " ")))
    by_year = Window.partitionBy(SCHOOL).orderBy(YEAR)
    state = F.struct(*TRACKED)
    records = current_records(df, [SCHOOL, YEAR, *TRACKED]).withColumn("NO_ENTIDADE", name)
    starts = (F.row_number().over(by_year) == 1) | ~state.eqNullSafe(F.lag(state).over(by_year))
    work = new_run_dir(spark, "school-versions")
    records.withColumn("__starts", starts.cast("int")).withColumn("__version", F.sum("__starts").over(by_year)).write.parquet(work)
    records = spark.read.parquet(work)

    versions = records.groupBy(SCHOOL, "__version", *TRACKED).agg(F.min(YEAR).alias("first_year"), F.max(YEAR).alias("last_year"))
    newest = F.max("__version").over(Window.partitionBy(SCHOOL))
    numbered = number_rows(versions.withColumn("is_current", F.col("__version") == newest), [SCHOOL, "first_year"])
    columns = ["id", SCHOOL, *TRACKED, "first_year", "last_year", "is_current"]
    numbered.select(*columns).write.parquet(f"{target}/DIM_ESCOLA")
    ids = numbered.select(SCHOOL, "__version", "id")
    records.join(ids, [SCHOOL, "__version"]).select(SCHOOL, YEAR, "id").write.parquet(f"{target}/record_versions")
    return spark.read.parquet(f"{target}/DIM_ESCOLA")


def run_merge_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_revisions(read_table(spark, tables_dir, "school_year"), new_run_dir(spark, "merge_revisions"))


def run_school_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return school_dimension_history(read_table(spark, tables_dir, "school_year"), new_run_dir(spark, "school_dimension_history"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

MERGE_REVISIONS_SQL = "WITH v AS (SELECT DISTINCT * FROM school_year)\n" + "\nUNION ALL\n".join(
    f"SELECT CO_ENTIDADE, NU_ANO_CENSO, DT_RECEBIMENTO, '{c}' AS column_name, CAST(a AS VARCHAR) AS old_value, "
    f"CAST(b AS VARCHAR) AS new_value FROM (SELECT CO_ENTIDADE, NU_ANO_CENSO, DT_RECEBIMENTO, {c} AS b, lag({c}) OVER w AS a, "
    "row_number() OVER w AS n FROM v WINDOW w AS (PARTITION BY CO_ENTIDADE, NU_ANO_CENSO ORDER BY DT_RECEBIMENTO)) "
    "WHERE n > 1 AND a IS DISTINCT FROM b"
    for c in SCHOOL_YEAR_COLUMNS
    if c not in _NOT_COMPARED
)

SCHOOL_DIMENSION_HISTORY_SQL = """
WITH cur AS (
  SELECT DISTINCT CO_ENTIDADE, NU_ANO_CENSO, upper(trim(regexp_replace(NO_ENTIDADE, ' +', ' ', 'g'))) AS NO_ENTIDADE,
         CO_MUNICIPIO, TP_DEPENDENCIA, TP_LOCALIZACAO, TP_SITUACAO_FUNCIONAMENTO
  FROM school_year
  QUALIFY rank() OVER (PARTITION BY CO_ENTIDADE, NU_ANO_CENSO ORDER BY DT_RECEBIMENTO DESC) = 1
),
state AS (
  SELECT *, concat_ws('|', NO_ENTIDADE, coalesce(CO_MUNICIPIO, -1), coalesce(TP_DEPENDENCIA, -1),
                      coalesce(TP_LOCALIZACAO, -1), coalesce(TP_SITUACAO_FUNCIONAMENTO, -1)) AS s
  FROM cur
),
marked AS (SELECT *, s IS DISTINCT FROM lag(s) OVER (PARTITION BY CO_ENTIDADE ORDER BY NU_ANO_CENSO) AS starts FROM state),
versioned AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY CO_ENTIDADE ORDER BY NU_ANO_CENSO) AS version FROM marked
),
spans AS (
  SELECT CO_ENTIDADE, version, NO_ENTIDADE, CO_MUNICIPIO, TP_DEPENDENCIA, TP_LOCALIZACAO, TP_SITUACAO_FUNCIONAMENTO,
         min(NU_ANO_CENSO) AS first_year, max(NU_ANO_CENSO) AS last_year
  FROM versioned GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY CO_ENTIDADE, first_year) AS id, CO_ENTIDADE, NO_ENTIDADE, CO_MUNICIPIO, TP_DEPENDENCIA,
       TP_LOCALIZACAO, TP_SITUACAO_FUNCIONAMENTO, first_year, last_year,
       version = max(version) OVER (PARTITION BY CO_ENTIDADE) AS is_current
FROM spans
"""
