"""Columns that come back under a new name in a later year, recognised by their values.

A column that a year's files have and the year before lacks is compared with
the columns that only the year before has.  Two columns are as similar as
their values are distributed alike: each value's share of the filled fields,
the smaller of both years, summed over all values.  A pair is matched when each
is the other's most similar column; ties go to the alphabetically first name.

Values are counted before anything is compared, and only for columns that come
or go.  Column names by year are few and are kept on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.parsing import decode_latin1, plain_split
from starmart.sources.archives import archive_year, census_records, data_records, headers, member_heads

_MATCHES = "NU_ANO_CENSO int, column_name string, old_name string, similarity double"


def _key(year: Column, name: Column) -> Column:
    return F.concat(year.cast("string"), F.lit(":"), name)


def rename_headers(lines: DataFrame, names: dict[tuple[int, str], str]) -> DataFrame:
    """``lines`` with header fields renamed; ``names`` maps year and upper-case name to the new name."""
    if not names:
        return lines
    pairs = [F.lit(text) for (year, old), new in names.items() for text in (f"{year}:{old}", new)]
    renamed = F.create_map(*pairs)
    year = archive_year(F.col("archive"))
    field = lambda x: F.coalesce(F.try_element_at(renamed, _key(year, F.upper(F.trim(x)))), x)
    header = F.encode(F.array_join(F.transform(plain_split(decode_latin1("line")), field), ";"), "ISO-8859-1")
    return lines.withColumn("line", F.when(F.col("line_no") == 1, header).otherwise(F.col("line")))


def names_by_year(lines: DataFrame, heads: DataFrame) -> dict[int, set[str]]:
    """Upper-case column names of each year's school files."""
    named = headers(lines, heads=heads).select(archive_year(F.col("archive")).alias("year"), F.explode("names").alias("name"))
    years: dict[int, set[str]] = {}
    for year, name in named.distinct().collect():
        years.setdefault(year, set()).add(name)
    return dict(sorted(years.items()))


def match_columns(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """One row for each year and new column: NU_ANO_CENSO, column_name, old_name, similarity (NULL: no match)."""
    spark = lines.sparkSession
    heads = heads if heads is not None else member_heads(lines)
    years = names_by_year(lines, heads)
    steps = list(zip(list(years), list(years)[1:]))
    new = [(year, name) for before, year in steps for name in sorted(years[year] - years[before])]
    # Counts of a column serve the comparison of this year: as a new column, or as one that is gone.
    roles = [(year, year, name, True) for year, name in new]
    roles += [(before, year, name, False) for before, year in steps for name in sorted(years[before] - years[year])]
    if not new:
        return spark.createDataFrame([], _MATCHES)
    columns = sorted({name for _, _, name, _ in roles})
    records = data_records(lines, heads=heads, columns=columns)
    value = lambda i: F.when(F.col("pos")[i] > 0, F.trim(F.try_element_at(F.col("fields"), F.col("pos")[i])))
    cells = F.array(*[F.struct(F.lit(name).alias("name"), value(i).alias("value")) for i, name in enumerate(columns)])
    filled = records.select(archive_year(F.col("archive")).alias("held"), F.explode(cells).alias("c")).select("held", "c.*").where("value != ''")
    wanted = sorted({f"{held}:{name}" for held, _, name, _ in roles})
    counts = filled.where(_key(F.col("held"), F.col("name")).isin(wanted)).groupBy("held", "name", "value").count().checkpoint()
    totals = counts.groupBy("held", "name").agg(F.sum("count").alias("total"))
    shares = counts.join(F.broadcast(totals), ["held", "name"]).withColumn("share", F.col("count") / F.col("total"))
    compared = shares.join(F.broadcast(spark.createDataFrame(roles, "held int, year int, name string, is_new boolean")), ["held", "name"])
    side = lambda is_new, name, share: compared.where(F.col("is_new") == is_new).select("year", "value", F.col("name").alias(name), F.col("share").alias(share))
    pairs = side(True, "column_name", "a").join(side(False, "old_name", "b"), ["year", "value"])
    # Rounded, so that equal sums tie in whatever order they were added up.
    pairs = pairs.groupBy("year", "column_name", "old_name").agg(F.round(F.sum(F.least("a", "b")), 12).alias("similarity"))
    first = lambda own, other: F.row_number().over(Window.partitionBy("year", own).orderBy(F.desc("similarity"), other))
    best = pairs.withColumn("p", first("column_name", "old_name")).withColumn("q", first("old_name", "column_name")).where("p = 1 AND q = 1")
    every = spark.createDataFrame(new, "year int, column_name string")
    found = every.join(best, ["year", "column_name"], "left")
    return found.select(F.col("year").alias("NU_ANO_CENSO"), "column_name", "old_name", "similarity")


def first_names(years: dict[int, set[str]], matches: dict[tuple[int, str], str]) -> dict[tuple[int, str], str]:
    """The oldest name of each column that was renamed, for every year that uses a later one."""
    names: dict[tuple[int, str], str] = {}
    before = None
    for year, held in years.items():
        for name in held:
            previous = matches.get((year, name), name)
            oldest = names.get((before, previous), previous)
            if oldest != name:
                names[year, name] = oldest
        before = year
    return names


def load_under_old_names(lines: DataFrame, target: str) -> DataFrame:
    """Save all years as one typed table under ``target``, renamed columns under their old names; return the matches."""
    heads = member_heads(lines)
    found = match_columns(lines, heads).checkpoint()
    matches = {(r[0], r[1]): r[2] for r in found.collect() if r[2] is not None}
    renamed = rename_headers(lines, first_names(names_by_year(lines, heads), matches))
    census_records(renamed).drop("line_no").write.partitionBy("NU_ANO_CENSO").parquet(target)
    return found
