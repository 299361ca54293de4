"""The eight dashboard figures, computed over a built star.

Each figure counts fact rows (one per school-year record).  Dimension
attributes are reached through the fact's keys with left joins, so rows whose
key is NULL fall into a NULL group and every breakdown sums to the total.
Dimensions are small and of measured size, so the joins are broadcast and a
figure is one scan of the fact plus one small aggregation.

``year`` selects the rows: ``None`` for all years, an integer, or
``'latest'`` for the largest census year loaded.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.model import build_star
from starmart.plans.refresh import publish, read_parquet_star
from starmart.session import broadcast_if_small, new_run_dir
from starmart.sources.tables import read_table
from starmart.spec import SCHOOL_YEAR_STAR, Star, with_dimensions

YEAR = "NU_ANO_CENSO"
LOCAL, DEPENDENCY, INTERNET = "DIM_LOCAL", "DIM_TP_DEPENDENCIA", "DIM_IN_INTERNET"


def _rows(star: Star, year: int | str | None) -> DataFrame:
    fact = star.fact
    if year is None:
        return fact
    if year == "latest":
        latest = fact.select(F.max(YEAR)).scalar()
        return fact.where(F.col(YEAR) == latest)
    return fact.where(F.col(YEAR) == F.lit(int(year)))


def with_attributes(star: Star, columns: Sequence[str], year: int | str | None = None) -> DataFrame:
    """Fact rows with the requested measure or dimension columns attached."""
    fact = _rows(star, year)
    measures = set(star.spec.measure_columns)
    needed = [c for c in columns if c not in measures]
    joined = fact
    for d in star.spec.dimensions:
        wanted = [c for c in needed if c in d.columns]
        if not wanted:
            continue
        needed = [c for c in needed if c not in wanted]
        side = star.dims[d.name].select(F.col("id").alias(f"__id_{d.name}"), *wanted)
        side = broadcast_if_small(side, star.sizes.get(d.name))
        joined = joined.join(side, joined[d.key_column] == side[f"__id_{d.name}"], "left")
    if needed:
        raise KeyError(f"columns not in the star: {needed}")
    return joined.select(*[c for c in columns])


def breakdown(star: Star, by: Sequence[str], year: int | str | None = None) -> DataFrame:
    """Fact-row count per value combination of ``by``; NULL groups kept."""
    return with_attributes(star, by, year).groupBy(*by).agg(F.count(F.lit(1)).alias("n_schools"))


def latest_census_year(star: Star) -> DataFrame:
    """The latest census year loaded; NULL when the fact is empty."""
    return star.fact.agg(F.max(YEAR).cast("int").alias(YEAR))


def total_schools(star: Star, year: int | str | None = None) -> DataFrame:
    """Number of fact rows."""
    return _rows(star, year).agg(F.count(F.lit(1)).alias("n_schools"))


def schools_by_region_dependency(star: Star, year: int | str | None = None) -> DataFrame:
    """Region → administration flows (Sankey edges)."""
    return breakdown(star, ["CO_REGIAO", "TP_DEPENDENCIA"], year)


def schools_by_region(star: Star, year: int | str | None = None) -> DataFrame:
    """Count per region of the location member; rows without one form the NULL group."""
    return breakdown(star, ["CO_REGIAO"], year)


def code_labels(code_label: DataFrame, column_name: str, code_col: str) -> DataFrame:
    """``(code_col, label)`` for one coded column of a code list."""
    return (
        code_label.where(F.col("column_name") == column_name)
        .select(F.col("code").alias(code_col), F.col("label"))
        .dropDuplicates([code_col])
    )


def schools_by_dependency(star: Star, labels: DataFrame, year: int | str | None = None) -> DataFrame:
    """Count and share per administration type, with its label (NULL when unknown)."""
    counts = breakdown(star, ["TP_DEPENDENCIA"], year)
    # The aggregated rows are one per administration code: the window is tiny.
    shared = counts.withColumn("share", F.col("n_schools") / F.sum("n_schools").over(Window.partitionBy()))
    named = shared.join(broadcast_if_small(labels), "TP_DEPENDENCIA", "left")
    return named.select("TP_DEPENDENCIA", "label", "n_schools", F.col("share").cast("double"))


def schools_by_computer_count(star: Star, year: int | str | None = None) -> DataFrame:
    """Frequency of each reported number of computers, ascending, NULL first."""
    return breakdown(star, ["NU_COMPUTADOR"], year).orderBy(F.col("NU_COMPUTADOR").asc_nulls_first())


def schools_by_internet(star: Star, year: int | str | None = None) -> DataFrame:
    """Count per internet-access value; NULL values form their own group."""
    return breakdown(star, ["IN_INTERNET"], year)


def top_municipalities(star: Star, k: int = 10, year: int | str | None = None) -> DataFrame:
    """The ``k`` municipalities with most fact rows; ties go to the lower code.

    Rows without a location member are dropped.  ``orderBy().limit()`` runs as
    a top-k: each task keeps its best k rows and one final task merges them,
    never a full sort.
    """
    counts = breakdown(star, ["CO_MUNICIPIO"], year).where(F.col("CO_MUNICIPIO").isNotNull())
    order = [F.col("n_schools").desc(), F.col("CO_MUNICIPIO").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "CO_MUNICIPIO", "n_schools"
    )


def dashboard_snapshot(star: Star, labels: DataFrame, k: int = 10) -> DataFrame:
    """All eight figures in one long table, from one grouping-sets pass over the fact.

    Columns: figure, CO_REGIAO, TP_DEPENDENCIA, NU_COMPUTADOR, IN_INTERNET,
    CO_MUNICIPIO, label, rank, n_schools, share, NU_ANO_CENSO.  A figure's
    rows leave the columns it does not use NULL; ``latest_census_year`` and
    ``total_schools`` are one row each, taken from the grand-total group.
    """
    cols = ["CO_REGIAO", "TP_DEPENDENCIA", "NU_COMPUTADOR", "IN_INTERNET", "CO_MUNICIPIO"]
    rows = with_attributes(star, [*cols, YEAR])
    sets = {
        "total_schools": [],
        "schools_by_region_dependency": ["CO_REGIAO", "TP_DEPENDENCIA"],
        "schools_by_region": ["CO_REGIAO"],
        "schools_by_dependency": ["TP_DEPENDENCIA"],
        "schools_by_computer_count": ["NU_COMPUTADOR"],
        "schools_by_internet": ["IN_INTERNET"],
        "top_municipalities": ["CO_MUNICIPIO"],
    }
    width = len(cols)

    def gid(group: list[str]) -> int:
        return sum(1 << (width - 1 - i) for i, c in enumerate(cols) if c not in group)

    figure = F.lit(None).cast("string")
    for name, group in sets.items():
        figure = F.when(F.col("__gid") == gid(group), F.lit(name)).otherwise(figure)
    grouped = (
        rows.groupingSets(list(sets.values()), *cols)
        .agg(F.grouping_id().alias("__gid"), F.count(F.lit(1)).alias("n_schools"), F.max(YEAR).alias("__latest"))
        .withColumn("figure", figure)
    )
    # Every row here is an aggregate, at most one per distinct code, so the
    # windows below run over a small table.
    everything = Window.partitionBy()
    by_count = Window.partitionBy("figure", F.col("CO_MUNICIPIO").isNull()).orderBy(F.col("n_schools").desc(), F.col("CO_MUNICIPIO").asc())
    total = F.max(F.when(F.col("figure") == "total_schools", F.col("n_schools"))).over(everything)
    scored = grouped.withColumn(
        "share", F.when(F.col("figure") == "schools_by_dependency", F.col("n_schools") / total)
    ).withColumn(
        "rank",
        F.when(F.col("figure") == "top_municipalities", F.row_number().over(by_count)),
    )
    kept = scored.where(
        (F.col("figure") != "top_municipalities") | (F.col("CO_MUNICIPIO").isNotNull() & (F.col("rank") <= k))
    )
    cards = kept.withColumn(
        "figure",
        F.explode(
            F.when(
                F.col("figure") == "total_schools", F.array(F.lit("total_schools"), F.lit("latest_census_year"))
            ).otherwise(F.array(F.col("figure")))
        ),
    )
    named = cards.join(
        broadcast_if_small(labels.select(F.col("TP_DEPENDENCIA").alias("__code"), "label")),
        (F.col("figure") == "schools_by_dependency") & (F.col("TP_DEPENDENCIA") == F.col("__code")),
        "left",
    )
    latest = F.col("figure") == "latest_census_year"
    return named.select(
        "figure",
        *cols,
        "label",
        F.col("rank").cast("int").alias("rank"),
        F.when(~latest, F.col("n_schools")).alias("n_schools"),
        F.col("share").cast("double").alias("share"),
        F.when(latest, F.col("__latest")).cast("int").alias(YEAR),
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder: build the school-year star, then the figure.
# ---------------------------------------------------------------------------


def school_year_star(
    spark: SparkSession, tables_dir: str, dimensions: Sequence[str] | None = None, row_ids: bool = False
) -> Star:
    """The school-year star of ``tables_dir`` (fact without serial ids by default).

    ``dimensions`` limits the star to the dimensions a figure reads: Spark
    keeps a left join even when nothing uses its columns, so building only
    those saves a lookup per row for each dimension left out.  Ids do not
    change, since every dimension is numbered on its own members.
    """
    spec = SCHOOL_YEAR_STAR
    if dimensions is not None:
        spec = with_dimensions(spec, [spec.dimension(n) for n in dimensions])
    return build_star(read_table(spark, tables_dir, "school_year"), spec, row_ids=row_ids)


def dependency_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_labels(read_table(spark, tables_dir, "code_label"), "TP_DEPENDENCIA", "TP_DEPENDENCIA")


def run_published_star_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight figures read from a star published as Parquet.

    The star is published once (full refresh into a fresh folder); the
    figures then scan only the published fact (partitioned by year) and
    broadcast its dimensions, whose sizes are measured when the star is read.
    """
    target = new_run_dir(spark, "published_star_dashboard")
    publish(build_star(read_table(spark, tables_dir, "school_year"), SCHOOL_YEAR_STAR), target)
    star = read_parquet_star(spark, target, SCHOOL_YEAR_STAR)
    return dashboard_snapshot(star, dependency_labels(spark, tables_dir))


def run_latest_census_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_census_year(school_year_star(spark, tables_dir, []))


def run_total_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_schools(school_year_star(spark, tables_dir, []))


def run_schools_by_region_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schools_by_region_dependency(school_year_star(spark, tables_dir, [LOCAL, DEPENDENCY]))


def run_schools_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schools_by_region(school_year_star(spark, tables_dir, [LOCAL]))


def run_schools_by_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schools_by_dependency(school_year_star(spark, tables_dir, [DEPENDENCY]), dependency_labels(spark, tables_dir))


def run_schools_by_computer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schools_by_computer_count(school_year_star(spark, tables_dir, []))


def run_schools_by_internet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schools_by_internet(school_year_star(spark, tables_dir, [INTERNET]))


def run_top_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_municipalities(school_year_star(spark, tables_dir, [LOCAL]))


def run_dashboard_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard_snapshot(
        school_year_star(spark, tables_dir, [LOCAL, DEPENDENCY, INTERNET]), dependency_labels(spark, tables_dir)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, stating what each figure returns.
# A row has a location member only when all three location parts are set.
# ---------------------------------------------------------------------------

_MEMBER_REGION = (
    "CASE WHEN CO_UF IS NOT NULL AND CO_MUNICIPIO IS NOT NULL AND CO_REGIAO IS NOT NULL "
    "THEN CO_REGIAO END"
)
_MEMBER_MUNICIPALITY = (
    "CASE WHEN CO_UF IS NOT NULL AND CO_MUNICIPIO IS NOT NULL AND CO_REGIAO IS NOT NULL "
    "THEN CO_MUNICIPIO END"
)

LATEST_CENSUS_YEAR_SQL = "SELECT CAST(max(NU_ANO_CENSO) AS INTEGER) AS NU_ANO_CENSO FROM school_year"

TOTAL_SCHOOLS_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_schools FROM school_year"

SCHOOLS_BY_REGION_DEPENDENCY_SQL = f"""
SELECT {_MEMBER_REGION} AS CO_REGIAO, TP_DEPENDENCIA, CAST(count(*) AS BIGINT) AS n_schools
FROM school_year GROUP BY 1, 2
"""

SCHOOLS_BY_REGION_SQL = f"""
SELECT {_MEMBER_REGION} AS CO_REGIAO, CAST(count(*) AS BIGINT) AS n_schools
FROM school_year GROUP BY 1
"""

SCHOOLS_BY_DEPENDENCY_SQL = """
WITH c AS (SELECT TP_DEPENDENCIA, count(*) AS n FROM school_year GROUP BY 1),
l AS (SELECT DISTINCT code, label FROM code_label WHERE column_name = 'TP_DEPENDENCIA')
SELECT c.TP_DEPENDENCIA, l.label, CAST(c.n AS BIGINT) AS n_schools,
       CAST(c.n AS DOUBLE) / sum(c.n) OVER () AS share
FROM c LEFT JOIN l ON c.TP_DEPENDENCIA = l.code
"""

SCHOOLS_BY_COMPUTER_COUNT_SQL = """
SELECT NU_COMPUTADOR, CAST(count(*) AS BIGINT) AS n_schools
FROM school_year GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SCHOOLS_BY_INTERNET_SQL = """
SELECT IN_INTERNET, CAST(count(*) AS BIGINT) AS n_schools FROM school_year GROUP BY 1
"""

TOP_MUNICIPALITIES_SQL = f"""
WITH c AS (
  SELECT {_MEMBER_MUNICIPALITY} AS CO_MUNICIPIO, count(*) AS n
  FROM school_year GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, CO_MUNICIPIO) AS INTEGER) AS rank,
       CO_MUNICIPIO, CAST(n AS BIGINT) AS n_schools
FROM c WHERE CO_MUNICIPIO IS NOT NULL
ORDER BY n DESC, CO_MUNICIPIO LIMIT 10
"""
