"""Census reports over the raw school-year records.

Most reports read *current records*: per school and census year, the record
with the latest reception time (:func:`starmart.functions.records.current_records`).
That reduction is one hash aggregation whose map side folds re-deliveries
and revisions before the shuffle; every report after it is a small grouped
aggregation.  Small tables that a report joins (per-year cut-offs, the
municipality list, code labels) are broadcast only after their size is
measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.records import current_records
from starmart.plans.dashboard import code_labels
from starmart.session import broadcast_if_small, checkpoint_dir
from starmart.sources.tables import read_table

YEAR = "NU_ANO_CENSO"
SCHOOL = "CO_ENTIDADE"
RECEIVED = "DT_RECEBIMENTO"
STAGES = ("INF", "FUND", "MED", "BAS")
RACES = ("ND", "BRANCA", "PRETA", "PARDA", "AMARELA", "INDIGENA")
# NU_FUNCIONARIOS and computer counts at or above this value are a marker, not a count.
COUNT_MARKER = 88888


def _ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _count(cond: Column | None = None) -> Column:
    return F.count(F.lit(1)) if cond is None else F.count_if(cond)


def _sum0(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def latest_year(df: DataFrame) -> Column:
    """The largest census year of ``df`` as a scalar subquery."""
    return df.select(F.max(YEAR)).scalar()


def latest_record_per_school_year(df: DataFrame) -> DataFrame:
    """The current record of every school-year, all columns unchanged."""
    return current_records(df)


def pupil_teacher_ratio_by_state(df: DataFrame) -> DataFrame:
    """Enrolments per teacher by stage, state and year, over records with both counts."""
    cols = [YEAR, "CO_UF"] + [f"QT_{k}_{s}" for s in STAGES for k in ("MAT", "DOC")]
    cur = current_records(df, [SCHOOL, *cols])
    stacked = cur.select(
        YEAR,
        "CO_UF",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("stage"),
                        F.col(f"QT_MAT_{s}").alias("mat"),
                        F.col(f"QT_DOC_{s}").alias("doc"),
                    )
                    for s in STAGES
                ]
            )
        ).alias("s"),
    )
    both = F.col("s.mat").isNotNull() & F.col("s.doc").isNotNull()
    agg = stacked.groupBy(YEAR, "CO_UF", F.col("s.stage").alias("stage")).agg(
        _sum0(F.when(both, F.col("s.mat"))).alias("enrolments"),
        _sum0(F.when(both, F.col("s.doc"))).alias("teachers"),
    )
    return agg.withColumn("ratio", _ratio(F.col("enrolments"), F.col("teachers")))


def schools_without_basic_services(df: DataFrame) -> DataFrame:
    """Per state and year, current records lacking electricity, sewage or drinking water."""
    cur = current_records(
        df, [SCHOOL, YEAR, "CO_UF", "IN_ENERGIA_INEXISTENTE", "IN_ESGOTO_INEXISTENTE", "IN_AGUA_POTAVEL"]
    )
    energy = F.col("IN_ENERGIA_INEXISTENTE") == 1
    sewage = F.col("IN_ESGOTO_INEXISTENTE") == 1
    return cur.groupBy(YEAR, "CO_UF").agg(
        _count().alias("n_schools"),
        _count(energy).alias("no_energy"),
        _count(sewage).alias("no_sewage"),
        _count(energy & sewage).alias("no_energy_nor_sewage"),
        _count(F.col("IN_AGUA_POTAVEL") == 0).alias("no_water"),
    )


def region_dependency_cube(df: DataFrame) -> DataFrame:
    """Counts of the latest year's current records over every subset of region, dependency, location.

    ``level`` is ``grouping_id()``: 4 when CO_REGIAO is rolled up, 2 for
    TP_DEPENDENCIA, 1 for TP_LOCALIZACAO; 7 is the grand total.
    """
    cols = ["CO_REGIAO", "TP_DEPENDENCIA", "TP_LOCALIZACAO"]
    cur = current_records(df, [SCHOOL, YEAR, *cols])
    latest = cur.where(F.col(YEAR) == latest_year(df))
    return latest.cube(*cols).agg(
        F.grouping_id().cast("int").alias("level"), _count().alias("n_schools")
    ).select("level", *cols, "n_schools")


def municipality_rank_within_state(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` municipalities with most current records of the latest year, per state."""
    cur = current_records(df, [SCHOOL, YEAR, "CO_UF", "CO_MUNICIPIO"])
    latest = cur.where((F.col(YEAR) == latest_year(df)) & F.col("CO_MUNICIPIO").isNotNull())
    counts = latest.groupBy("CO_UF", "CO_MUNICIPIO").agg(_count().alias("n_schools"))
    # One row per municipality of a state: the window groups are small.
    w = Window.partitionBy("CO_UF").orderBy(F.col("n_schools").desc(), F.col("CO_MUNICIPIO").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("CO_UF", "rank", "CO_MUNICIPIO", "n_schools")


def school_openings_closings(df: DataFrame) -> DataFrame:
    """Per year: distinct schools, schools in their first year and in their last year."""
    per_school = df.groupBy(SCHOOL).agg(
        F.min(YEAR).alias("first"),
        F.max(YEAR).alias("last"),
        # A school's distinct years: bounded by the number of census years.
        F.collect_set(YEAR).alias("years"),
    )
    years = per_school.select("first", "last", F.explode("years").alias(YEAR))
    return years.groupBy(YEAR).agg(
        _count().alias("n_schools"),
        _count(F.col(YEAR) == F.col("first")).alias("n_first"),
        _count(F.col(YEAR) == F.col("last")).alias("n_last"),
    )


def internet_adoption_transitions(df: DataFrame) -> DataFrame:
    """Schools gaining or losing internet between consecutive census years, per state."""
    cur = current_records(df, [SCHOOL, YEAR, "CO_UF", "IN_INTERNET"]).where(F.col("IN_INTERNET").isin(0, 1))
    now = cur.alias("now")
    before = cur.select(
        F.col(SCHOOL).alias("b_school"), (F.col(YEAR) + 1).alias("b_next"), F.col("IN_INTERNET").alias("b_net")
    )
    pairs = now.join(
        before, (F.col(f"now.{SCHOOL}") == F.col("b_school")) & (F.col(f"now.{YEAR}") == F.col("b_next")), "inner"
    )
    return pairs.groupBy(F.col(f"now.{YEAR}").alias(YEAR), F.col("now.CO_UF").alias("CO_UF")).agg(
        _count().alias("n_pairs"),
        _count((F.col("b_net") == 0) & (F.col("now.IN_INTERNET") == 1)).alias("n_gained"),
        _count((F.col("b_net") == 1) & (F.col("now.IN_INTERNET") == 0)).alias("n_lost"),
    )


def computer_band(col: Column) -> Column:
    """Band label of a computer count; markers (>= 88888 or negative) apart."""
    return (
        F.when(col.isNull(), "unknown")
        .when((col < 0) | (col >= COUNT_MARKER), "marker")
        .when(col == 0, "0")
        .when(col <= 4, "1-4")
        .when(col <= 9, "5-9")
        .when(col <= 19, "10-19")
        .when(col <= 49, "20-49")
        .otherwise("50+")
    )


def computers_histogram_by_year(df: DataFrame) -> DataFrame:
    cur = current_records(df, [SCHOOL, YEAR, "NU_COMPUTADOR"])
    return cur.groupBy(YEAR, computer_band(F.col("NU_COMPUTADOR")).alias("band")).agg(_count().alias("n_schools"))


def staff_median_by_dependency(df: DataFrame) -> DataFrame:
    """Exact lower median of staff per administration type and year.

    ``percentile_disc`` keeps a value → count map per group (bounded by the
    distinct staff counts below the marker), merged across map tasks.
    """
    cur = current_records(df, [SCHOOL, YEAR, "TP_DEPENDENCIA", "NU_FUNCIONARIOS"])
    used = cur.where(F.col("NU_FUNCIONARIOS").isNotNull() & (F.col("NU_FUNCIONARIOS") < COUNT_MARKER))
    return used.groupBy(YEAR, "TP_DEPENDENCIA").agg(
        _count().alias("n_schools"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY NU_FUNCIONARIOS)").cast("int").alias("median_staff"),
    )


def school_counts_by_state_year(df: DataFrame) -> DataFrame:
    """Distinct schools and active schools per state and year (current records)."""
    cur = current_records(df, [SCHOOL, YEAR, "CO_UF", "TP_SITUACAO_FUNCIONAMENTO"])
    # Current records are unique per school and year, so counting them counts schools.
    return cur.groupBy(YEAR, "CO_UF").agg(
        _count().alias("n_schools"),
        _count(F.col("TP_SITUACAO_FUNCIONAMENTO") == 1).alias("n_active"),
    )


def infrastructure_rates_by_region_year(df: DataFrame) -> DataFrame:
    """Share of current records with internet, library, computers and drinking water."""
    flags = {
        "rate_internet": "IN_INTERNET",
        "rate_library": "IN_BIBLIOTECA",
        "rate_computer": "IN_COMPUTADOR",
        "rate_water": "IN_AGUA_POTAVEL",
    }
    cur = current_records(df, [SCHOOL, YEAR, "CO_REGIAO", *flags.values()])
    return cur.groupBy(YEAR, "CO_REGIAO").agg(
        _count().alias("n_schools"),
        *[_ratio(_count(F.col(c) == 1), F.count(c)).alias(name) for name, c in flags.items()],
    )


def students_per_computer_by_state(df: DataFrame) -> DataFrame:
    cur = current_records(df, [SCHOOL, YEAR, "CO_UF", "QT_MAT_BAS", "NU_COMP_ALUNO"])
    used = cur.where(
        F.col("QT_MAT_BAS").isNotNull() & F.col("NU_COMP_ALUNO").isNotNull() & (F.col("NU_COMP_ALUNO") < COUNT_MARKER)
    )
    agg = used.groupBy(YEAR, "CO_UF").agg(
        _sum0(F.col("QT_MAT_BAS")).alias("enrolments"), _sum0(F.col("NU_COMP_ALUNO")).alias("computers")
    )
    return agg.withColumn("ratio", _ratio(F.col("enrolments"), F.col("computers")))


def classroom_utilization_by_dependency(df: DataFrame) -> DataFrame:
    cur = current_records(df, [SCHOOL, YEAR, "TP_DEPENDENCIA", "NU_SALAS_EXISTENTES", "NU_SALAS_UTILIZADAS"])
    used = cur.where(F.col("NU_SALAS_EXISTENTES").isNotNull() & F.col("NU_SALAS_UTILIZADAS").isNotNull())
    agg = used.groupBy(YEAR, "TP_DEPENDENCIA").agg(
        _sum0(F.col("NU_SALAS_EXISTENTES")).alias("rooms"),
        _sum0(F.col("NU_SALAS_UTILIZADAS")).alias("used"),
        _count(F.col("NU_SALAS_UTILIZADAS") > F.col("NU_SALAS_EXISTENTES")).alias("n_overused"),
    )
    return agg.select(
        YEAR, "TP_DEPENDENCIA", "rooms", "used", _ratio(F.col("used"), F.col("rooms")).alias("utilization"), "n_overused"
    )


def enrolment_by_race_region(df: DataFrame) -> DataFrame:
    """Basic enrolment by declared colour or race, with its share of the year and region."""
    cols = [f"QT_MAT_BAS_{r}" for r in RACES]
    cur = current_records(df, [SCHOOL, YEAR, "CO_REGIAO", *cols])
    stacked = cur.select(
        YEAR,
        "CO_REGIAO",
        F.explode(F.array(*[F.struct(F.lit(r).alias("race"), F.col(f"QT_MAT_BAS_{r}").alias("n")) for r in RACES])).alias(
            "s"
        ),
    )
    agg = stacked.groupBy(YEAR, "CO_REGIAO", F.col("s.race").alias("race")).agg(_sum0(F.col("s.n")).alias("enrolments"))
    # Six aggregated rows per year and region: a small window.
    total = F.sum("enrolments").over(Window.partitionBy(YEAR, "CO_REGIAO"))
    return agg.withColumn("share", _ratio(F.col("enrolments"), total))


def enrolment_trend_by_stage(df: DataFrame) -> DataFrame:
    """National enrolment per stage and year with the change from the previous calendar year.

    The per-year totals (one row per year and stage) are materialised once
    and joined to themselves shifted by a year; the join side's size is then
    known before it is broadcast.
    """
    cols = [f"QT_MAT_{s}" for s in STAGES]
    cur = current_records(df, [SCHOOL, YEAR, *cols])
    stacked = cur.select(
        YEAR, F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(f"QT_MAT_{s}").alias("n")) for s in STAGES])).alias("s")
    )
    agg = stacked.groupBy(YEAR, F.col("s.stage").alias("stage")).agg(_sum0(F.col("s.n")).alias("enrolments"))
    checkpoint_dir(df.sparkSession)
    agg = agg.checkpoint(eager=True)
    prev = agg.select((F.col(YEAR) + 1).alias(YEAR), "stage", F.col("enrolments").alias("__prev"))
    joined = agg.join(broadcast_if_small(prev), [YEAR, "stage"], "left")
    return joined.select(YEAR, "stage", "enrolments", (F.col("enrolments") - F.col("__prev")).alias("change"))


def schools_by_location_type(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows per location type and year, labelled Urban or Rural."""
    counts = df.groupBy(YEAR, "TP_LOCALIZACAO").agg(_count().alias("n_schools"))
    named = counts.join(broadcast_if_small(labels), "TP_LOCALIZACAO", "left")
    return named.select(YEAR, "TP_LOCALIZACAO", "label", "n_schools")


def late_records(df: DataFrame) -> DataFrame:
    """Per year, rows received after the next year's deliveries had begun.

    Two passes: one aggregation per year (materialised; one row per census
    year), then a count of late rows against the broadcast cut-offs.
    """
    checkpoint_dir(df.sparkSession)
    yearly = (
        df.groupBy(YEAR)
        .agg(_count().alias("n_rows"), F.max(RECEIVED).alias("last_received"), F.min(RECEIVED).alias("__first"))
        .checkpoint(eager=True)
    )
    cutoffs = yearly.select((F.col(YEAR) - 1).alias(YEAR), F.col("__first").alias("__cutoff"))
    marked = df.select(YEAR, RECEIVED).join(broadcast_if_small(cutoffs), YEAR, "left")
    late = marked.groupBy(YEAR).agg(_count(F.col(RECEIVED) > F.col("__cutoff")).alias("n_late"))
    return yearly.join(broadcast_if_small(late.select(YEAR, "n_late")), YEAR).select(
        YEAR, "n_rows", "n_late", "last_received"
    )


def delivery_file_summary(df: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct rows, distinct school-years, first and last reception.

    Rows equal in school, year and reception time are exact copies, so distinct
    rows are counted on those three columns.  Each level of the aggregation
    combines on the map side before its shuffle.
    """
    key = ["NO_ARQUIVO", SCHOOL, YEAR]
    versions = df.groupBy(*key, RECEIVED).agg(_count().alias("n"))
    school_years = versions.groupBy(*key).agg(
        F.sum("n").alias("n"), _count().alias("versions"), F.min(RECEIVED).alias("lo"), F.max(RECEIVED).alias("hi")
    )
    return school_years.groupBy("NO_ARQUIVO").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum("versions").cast("long").alias("n_distinct_rows"),
        _count().alias("n_school_years"),
        F.min("lo").alias("first_received"),
        F.max("hi").alias("last_received"),
    )


def local_dimension_conflicts(df: DataFrame) -> DataFrame:
    """Municipality codes found with more than one (state, region) pair."""
    tuples = (
        df.where(F.col("CO_MUNICIPIO").isNotNull())
        .groupBy("CO_MUNICIPIO", "CO_UF", "CO_REGIAO")
        .agg(_count().alias("n"))
    )
    per_code = tuples.groupBy("CO_MUNICIPIO").agg(_count().alias("n_tuples"), F.sum("n").cast("long").alias("n_rows"))
    return per_code.where(F.col("n_tuples") >= 2)


def municipality_name_variants(df: DataFrame, municipality: DataFrame) -> DataFrame:
    """Municipality codes written under several exact spellings."""
    spellings = (
        df.where(F.col("CO_MUNICIPIO").isNotNull() & F.col("NO_MUNICIPIO").isNotNull())
        .groupBy("CO_MUNICIPIO", "NO_MUNICIPIO")
        .agg(_count().alias("n"))
    )
    reference = municipality.select("CO_MUNICIPIO", F.col("NO_MUNICIPIO").alias("__ref"))
    named = spellings.join(broadcast_if_small(reference), "CO_MUNICIPIO", "left")
    nonstandard = F.col("__ref").isNull() | (F.col("NO_MUNICIPIO") != F.col("__ref"))
    per_code = named.groupBy("CO_MUNICIPIO").agg(
        _count().alias("n_spellings"),
        _sum0(F.when(nonstandard, F.col("n"))).alias("n_rows_nonstandard"),
        F.sum("n").cast("long").alias("n_rows"),
    )
    return per_code.where(F.col("n_spellings") >= 2)


def revision_summary_by_year(df: DataFrame) -> DataFrame:
    """Per year: school-years, those revised (several reception times), and what revisions changed.

    For each school-year the first and the latest delivery are compared
    (``min_by``/``max_by`` on reception time, one hash aggregation with
    map-side combine); ``n_changed_computers`` and ``n_changed_internet``
    count revised school-years whose latest value differs from the first,
    NULL and a value counting as different.
    """
    per = df.groupBy(SCHOOL, YEAR).agg(
        F.count_distinct(RECEIVED).alias("versions"),
        F.min_by("NU_COMPUTADOR", RECEIVED).alias("c0"),
        F.max_by("NU_COMPUTADOR", RECEIVED).alias("c1"),
        F.min_by("IN_INTERNET", RECEIVED).alias("i0"),
        F.max_by("IN_INTERNET", RECEIVED).alias("i1"),
    )
    revised = F.col("versions") > 1
    return per.groupBy(YEAR).agg(
        _count().alias("n_school_years"),
        _count(revised).alias("n_revised"),
        _count(revised & ~F.col("c0").eqNullSafe(F.col("c1"))).alias("n_changed_computers"),
        _count(revised & ~F.col("i0").eqNullSafe(F.col("i1"))).alias("n_changed_internet"),
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------


def _sy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "school_year")


def run_latest_record_per_school_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_record_per_school_year(_sy(spark, tables_dir))


def run_pupil_teacher_ratio_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pupil_teacher_ratio_by_state(_sy(spark, tables_dir))


def run_schools_without_basic_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schools_without_basic_services(_sy(spark, tables_dir))


def run_region_dependency_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_dependency_cube(_sy(spark, tables_dir))


def run_municipality_rank_within_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return municipality_rank_within_state(_sy(spark, tables_dir))


def run_school_openings_closings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return school_openings_closings(_sy(spark, tables_dir))


def run_internet_adoption_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return internet_adoption_transitions(_sy(spark, tables_dir))


def run_computers_histogram_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return computers_histogram_by_year(_sy(spark, tables_dir))


def run_staff_median_by_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff_median_by_dependency(_sy(spark, tables_dir))


def run_school_counts_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return school_counts_by_state_year(_sy(spark, tables_dir))


def run_infrastructure_rates_by_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return infrastructure_rates_by_region_year(_sy(spark, tables_dir))


def run_students_per_computer_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return students_per_computer_by_state(_sy(spark, tables_dir))


def run_classroom_utilization_by_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classroom_utilization_by_dependency(_sy(spark, tables_dir))


def run_enrolment_by_race_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrolment_by_race_region(_sy(spark, tables_dir))


def run_enrolment_trend_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrolment_trend_by_stage(_sy(spark, tables_dir))


def run_schools_by_location_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = code_labels(read_table(spark, tables_dir, "code_label"), "TP_LOCALIZACAO", "TP_LOCALIZACAO")
    return schools_by_location_type(_sy(spark, tables_dir), labels)


def run_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_records(_sy(spark, tables_dir))


def run_delivery_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_file_summary(_sy(spark, tables_dir))


def run_revision_summary_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_summary_by_year(_sy(spark, tables_dir))


def run_local_dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return local_dimension_conflicts(_sy(spark, tables_dir))


def run_municipality_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return municipality_name_variants(_sy(spark, tables_dir), read_table(spark, tables_dir, "municipality"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  ``cur`` is the current record of each school-year.
# ---------------------------------------------------------------------------

CURRENT = """cur AS (
  SELECT * FROM school_year
  QUALIFY row_number() OVER (PARTITION BY CO_ENTIDADE, NU_ANO_CENSO ORDER BY DT_RECEBIMENTO DESC) = 1
)"""

LATEST_RECORD_PER_SCHOOL_YEAR_SQL = f"WITH {CURRENT} SELECT * FROM cur"

PUPIL_TEACHER_RATIO_BY_STATE_SQL = f"""
WITH {CURRENT},
s AS (
""" + "\nUNION ALL\n".join(
    f"SELECT NU_ANO_CENSO, CO_UF, '{s}' AS stage, QT_MAT_{s} AS mat, QT_DOC_{s} AS doc FROM cur" for s in STAGES
) + """
)
SELECT NU_ANO_CENSO, CO_UF, stage,
       CAST(coalesce(sum(mat) FILTER (WHERE mat IS NOT NULL AND doc IS NOT NULL), 0) AS BIGINT) AS enrolments,
       CAST(coalesce(sum(doc) FILTER (WHERE mat IS NOT NULL AND doc IS NOT NULL), 0) AS BIGINT) AS teachers,
       CASE WHEN coalesce(sum(doc) FILTER (WHERE mat IS NOT NULL AND doc IS NOT NULL), 0) = 0 THEN NULL
            ELSE CAST(sum(mat) FILTER (WHERE mat IS NOT NULL AND doc IS NOT NULL) AS DOUBLE)
                 / sum(doc) FILTER (WHERE mat IS NOT NULL AND doc IS NOT NULL) END AS ratio
FROM s GROUP BY 1, 2, 3
"""

SCHOOLS_WITHOUT_BASIC_SERVICES_SQL = f"""
WITH {CURRENT}
SELECT NU_ANO_CENSO, CO_UF, CAST(count(*) AS BIGINT) AS n_schools,
       CAST(count(*) FILTER (WHERE IN_ENERGIA_INEXISTENTE = 1) AS BIGINT) AS no_energy,
       CAST(count(*) FILTER (WHERE IN_ESGOTO_INEXISTENTE = 1) AS BIGINT) AS no_sewage,
       CAST(count(*) FILTER (WHERE IN_ENERGIA_INEXISTENTE = 1 AND IN_ESGOTO_INEXISTENTE = 1) AS BIGINT)
         AS no_energy_nor_sewage,
       CAST(count(*) FILTER (WHERE IN_AGUA_POTAVEL = 0) AS BIGINT) AS no_water
FROM cur GROUP BY 1, 2
"""

REGION_DEPENDENCY_CUBE_SQL = f"""
WITH {CURRENT}
SELECT CAST(4 * grouping(CO_REGIAO) + 2 * grouping(TP_DEPENDENCIA) + grouping(TP_LOCALIZACAO) AS INTEGER) AS level,
       CO_REGIAO, TP_DEPENDENCIA, TP_LOCALIZACAO, CAST(count(*) AS BIGINT) AS n_schools
FROM cur WHERE NU_ANO_CENSO = (SELECT max(NU_ANO_CENSO) FROM school_year)
GROUP BY CUBE (CO_REGIAO, TP_DEPENDENCIA, TP_LOCALIZACAO)
"""

MUNICIPALITY_RANK_WITHIN_STATE_SQL = f"""
WITH {CURRENT},
c AS (
  SELECT CO_UF, CO_MUNICIPIO, count(*) AS n FROM cur
  WHERE NU_ANO_CENSO = (SELECT max(NU_ANO_CENSO) FROM school_year) AND CO_MUNICIPIO IS NOT NULL
  GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY CO_UF ORDER BY n DESC, CO_MUNICIPIO) AS rk FROM c)
SELECT CO_UF, CAST(rk AS INTEGER) AS rank, CO_MUNICIPIO, CAST(n AS BIGINT) AS n_schools FROM r WHERE rk <= 3
"""

SCHOOL_OPENINGS_CLOSINGS_SQL = """
WITH sy AS (SELECT DISTINCT CO_ENTIDADE, NU_ANO_CENSO FROM school_year),
b AS (SELECT CO_ENTIDADE, min(NU_ANO_CENSO) AS f, max(NU_ANO_CENSO) AS l FROM sy GROUP BY 1)
SELECT sy.NU_ANO_CENSO, CAST(count(*) AS BIGINT) AS n_schools,
       CAST(count(*) FILTER (WHERE sy.NU_ANO_CENSO = b.f) AS BIGINT) AS n_first,
       CAST(count(*) FILTER (WHERE sy.NU_ANO_CENSO = b.l) AS BIGINT) AS n_last
FROM sy JOIN b USING (CO_ENTIDADE) GROUP BY 1
"""

INTERNET_ADOPTION_TRANSITIONS_SQL = f"""
WITH {CURRENT},
c AS (SELECT * FROM cur WHERE IN_INTERNET IN (0, 1))
SELECT a.NU_ANO_CENSO, a.CO_UF, CAST(count(*) AS BIGINT) AS n_pairs,
       CAST(count(*) FILTER (WHERE b.IN_INTERNET = 0 AND a.IN_INTERNET = 1) AS BIGINT) AS n_gained,
       CAST(count(*) FILTER (WHERE b.IN_INTERNET = 1 AND a.IN_INTERNET = 0) AS BIGINT) AS n_lost
FROM c a JOIN c b ON a.CO_ENTIDADE = b.CO_ENTIDADE AND b.NU_ANO_CENSO = a.NU_ANO_CENSO - 1
GROUP BY 1, 2
"""

COMPUTERS_HISTOGRAM_BY_YEAR_SQL = f"""
WITH {CURRENT}
SELECT NU_ANO_CENSO,
  CASE WHEN NU_COMPUTADOR IS NULL THEN 'unknown'
       WHEN NU_COMPUTADOR < 0 OR NU_COMPUTADOR >= 88888 THEN 'marker'
       WHEN NU_COMPUTADOR = 0 THEN '0'
       WHEN NU_COMPUTADOR <= 4 THEN '1-4'
       WHEN NU_COMPUTADOR <= 9 THEN '5-9'
       WHEN NU_COMPUTADOR <= 19 THEN '10-19'
       WHEN NU_COMPUTADOR <= 49 THEN '20-49'
       ELSE '50+' END AS band,
  CAST(count(*) AS BIGINT) AS n_schools
FROM cur GROUP BY 1, 2
"""

STAFF_MEDIAN_BY_DEPENDENCY_SQL = f"""
WITH {CURRENT},
u AS (
  SELECT NU_ANO_CENSO, TP_DEPENDENCIA, NU_FUNCIONARIOS AS v,
         row_number() OVER (PARTITION BY NU_ANO_CENSO, TP_DEPENDENCIA ORDER BY NU_FUNCIONARIOS) AS rn,
         count(*) OVER (PARTITION BY NU_ANO_CENSO, TP_DEPENDENCIA) AS n
  FROM cur WHERE NU_FUNCIONARIOS IS NOT NULL AND NU_FUNCIONARIOS < 88888
)
SELECT NU_ANO_CENSO, TP_DEPENDENCIA, CAST(max(n) AS BIGINT) AS n_schools,
       CAST(max(v) FILTER (WHERE rn = (n + 1) // 2) AS INTEGER) AS median_staff
FROM u GROUP BY 1, 2
"""

SCHOOL_COUNTS_BY_STATE_YEAR_SQL = f"""
WITH {CURRENT}
SELECT NU_ANO_CENSO, CO_UF, CAST(count(DISTINCT CO_ENTIDADE) AS BIGINT) AS n_schools,
       CAST(count(DISTINCT CO_ENTIDADE) FILTER (WHERE TP_SITUACAO_FUNCIONAMENTO = 1) AS BIGINT) AS n_active
FROM cur GROUP BY 1, 2
"""

INFRASTRUCTURE_RATES_BY_REGION_YEAR_SQL = f"""
WITH {CURRENT}
SELECT NU_ANO_CENSO, CO_REGIAO, CAST(count(*) AS BIGINT) AS n_schools,
""" + ",\n".join(
    f"  CASE WHEN count({c}) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE {c} = 1) AS DOUBLE) / count({c}) END AS {n}"
    for n, c in (
        ("rate_internet", "IN_INTERNET"),
        ("rate_library", "IN_BIBLIOTECA"),
        ("rate_computer", "IN_COMPUTADOR"),
        ("rate_water", "IN_AGUA_POTAVEL"),
    )
) + "\nFROM cur GROUP BY 1, 2\n"

STUDENTS_PER_COMPUTER_BY_STATE_SQL = f"""
WITH {CURRENT}
SELECT NU_ANO_CENSO, CO_UF, CAST(sum(QT_MAT_BAS) AS BIGINT) AS enrolments,
       CAST(sum(NU_COMP_ALUNO) AS BIGINT) AS computers,
       CASE WHEN sum(NU_COMP_ALUNO) = 0 THEN NULL
            ELSE CAST(sum(QT_MAT_BAS) AS DOUBLE) / sum(NU_COMP_ALUNO) END AS ratio
FROM cur
WHERE QT_MAT_BAS IS NOT NULL AND NU_COMP_ALUNO IS NOT NULL AND NU_COMP_ALUNO < 88888
GROUP BY 1, 2
"""

CLASSROOM_UTILIZATION_BY_DEPENDENCY_SQL = f"""
WITH {CURRENT}
SELECT NU_ANO_CENSO, TP_DEPENDENCIA, CAST(sum(NU_SALAS_EXISTENTES) AS BIGINT) AS rooms,
       CAST(sum(NU_SALAS_UTILIZADAS) AS BIGINT) AS used,
       CASE WHEN sum(NU_SALAS_EXISTENTES) = 0 THEN NULL
            ELSE CAST(sum(NU_SALAS_UTILIZADAS) AS DOUBLE) / sum(NU_SALAS_EXISTENTES) END AS utilization,
       CAST(count(*) FILTER (WHERE NU_SALAS_UTILIZADAS > NU_SALAS_EXISTENTES) AS BIGINT) AS n_overused
FROM cur WHERE NU_SALAS_EXISTENTES IS NOT NULL AND NU_SALAS_UTILIZADAS IS NOT NULL
GROUP BY 1, 2
"""

ENROLMENT_BY_RACE_REGION_SQL = f"""
WITH {CURRENT},
s AS (
""" + "\nUNION ALL\n".join(
    f"SELECT NU_ANO_CENSO, CO_REGIAO, '{r}' AS race, QT_MAT_BAS_{r} AS n FROM cur" for r in RACES
) + """
),
a AS (SELECT NU_ANO_CENSO, CO_REGIAO, race, coalesce(sum(n), 0) AS e FROM s GROUP BY 1, 2, 3)
SELECT NU_ANO_CENSO, CO_REGIAO, race, CAST(e AS BIGINT) AS enrolments,
       CASE WHEN sum(e) OVER (PARTITION BY NU_ANO_CENSO, CO_REGIAO) = 0 THEN NULL
            ELSE CAST(e AS DOUBLE) / sum(e) OVER (PARTITION BY NU_ANO_CENSO, CO_REGIAO) END AS share
FROM a
"""

ENROLMENT_TREND_BY_STAGE_SQL = f"""
WITH {CURRENT},
s AS (
""" + "\nUNION ALL\n".join(f"SELECT NU_ANO_CENSO, '{s}' AS stage, QT_MAT_{s} AS n FROM cur" for s in STAGES) + """
),
a AS (SELECT NU_ANO_CENSO, stage, coalesce(sum(n), 0) AS e FROM s GROUP BY 1, 2)
SELECT a.NU_ANO_CENSO, a.stage, CAST(a.e AS BIGINT) AS enrolments, CAST(a.e - p.e AS BIGINT) AS change
FROM a LEFT JOIN a p ON p.NU_ANO_CENSO = a.NU_ANO_CENSO - 1 AND p.stage = a.stage
"""

SCHOOLS_BY_LOCATION_TYPE_SQL = """
WITH l AS (SELECT DISTINCT code, label FROM code_label WHERE column_name = 'TP_LOCALIZACAO')
SELECT s.NU_ANO_CENSO, s.TP_LOCALIZACAO, l.label, CAST(count(*) AS BIGINT) AS n_schools
FROM school_year s LEFT JOIN l ON s.TP_LOCALIZACAO = l.code
GROUP BY 1, 2, 3
"""

LATE_RECORDS_SQL = """
WITH y AS (SELECT NU_ANO_CENSO, min(DT_RECEBIMENTO) AS first_dt FROM school_year GROUP BY 1)
SELECT s.NU_ANO_CENSO, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE n.first_dt IS NOT NULL AND s.DT_RECEBIMENTO > n.first_dt) AS BIGINT) AS n_late,
       max(s.DT_RECEBIMENTO) AS last_received
FROM school_year s LEFT JOIN y n ON n.NU_ANO_CENSO = s.NU_ANO_CENSO + 1
GROUP BY 1
"""

DELIVERY_FILE_SUMMARY_SQL = """
WITH d AS (SELECT NO_ARQUIVO, count(*) AS n FROM (SELECT DISTINCT * FROM school_year) GROUP BY 1)
SELECT s.NO_ARQUIVO, CAST(count(*) AS BIGINT) AS n_rows, CAST(any_value(d.n) AS BIGINT) AS n_distinct_rows,
       CAST(count(DISTINCT (s.CO_ENTIDADE, s.NU_ANO_CENSO)) AS BIGINT) AS n_school_years,
       min(s.DT_RECEBIMENTO) AS first_received, max(s.DT_RECEBIMENTO) AS last_received
FROM school_year s LEFT JOIN d ON s.NO_ARQUIVO IS NOT DISTINCT FROM d.NO_ARQUIVO
GROUP BY s.NO_ARQUIVO
"""

LOCAL_DIMENSION_CONFLICTS_SQL = """
WITH t AS (
  SELECT CO_MUNICIPIO, CO_UF, CO_REGIAO, count(*) AS n FROM school_year
  WHERE CO_MUNICIPIO IS NOT NULL GROUP BY 1, 2, 3
)
SELECT CO_MUNICIPIO, CAST(count(*) AS BIGINT) AS n_tuples, CAST(sum(n) AS BIGINT) AS n_rows
FROM t GROUP BY 1 HAVING count(*) >= 2
"""

MUNICIPALITY_NAME_VARIANTS_SQL = """
WITH t AS (
  SELECT CO_MUNICIPIO, NO_MUNICIPIO, count(*) AS n FROM school_year
  WHERE CO_MUNICIPIO IS NOT NULL AND NO_MUNICIPIO IS NOT NULL GROUP BY 1, 2
)
SELECT t.CO_MUNICIPIO, CAST(count(*) AS BIGINT) AS n_spellings,
       CAST(coalesce(sum(n) FILTER (WHERE m.NO_MUNICIPIO IS NULL OR t.NO_MUNICIPIO <> m.NO_MUNICIPIO), 0) AS BIGINT)
         AS n_rows_nonstandard,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM t LEFT JOIN municipality m ON m.CO_MUNICIPIO = t.CO_MUNICIPIO
GROUP BY 1 HAVING count(*) >= 2
"""

REVISION_SUMMARY_BY_YEAR_SQL = """
WITH v AS (
  SELECT CO_ENTIDADE, NU_ANO_CENSO, count(DISTINCT DT_RECEBIMENTO) AS versions,
         arg_min_null(NU_COMPUTADOR, DT_RECEBIMENTO) AS c0, arg_max_null(NU_COMPUTADOR, DT_RECEBIMENTO) AS c1,
         arg_min_null(IN_INTERNET, DT_RECEBIMENTO) AS i0, arg_max_null(IN_INTERNET, DT_RECEBIMENTO) AS i1
  FROM school_year GROUP BY 1, 2
)
SELECT NU_ANO_CENSO, CAST(count(*) AS BIGINT) AS n_school_years,
       CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS n_revised,
       CAST(count(*) FILTER (WHERE versions > 1 AND c0 IS DISTINCT FROM c1) AS BIGINT) AS n_changed_computers,
       CAST(count(*) FILTER (WHERE versions > 1 AND i0 IS DISTINCT FROM i1) AS BIGINT) AS n_changed_internet
FROM v GROUP BY 1
"""
