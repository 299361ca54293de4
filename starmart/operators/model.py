"""Dimensions and facts from a flat table and a :class:`~starmart.spec.StarSpec`.

The plan for a whole star is:

1. ``cast_project`` once, so dimension members and fact keys carry the same
   typed values (a raw 1.9 becomes 1 on both sides).
2. One ``groupingSets`` pass collects the distinct members of every
   dimension at once (partial aggregation on the map side, one shuffle of
   distinct members); the result is small and is materialised, then split by
   ``grouping_id()`` (never by NULL tests: NULL is a real member).
3. Each dimension is numbered 1..n in ascending tuple order, NULL first.
4. The fact keeps its measures and looks each dimension's id up with a left
   equi-join (NULL never matches); dimensions of measured, bounded size are
   broadcast, so the fact is never shuffled for the lookups.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starmart.functions.parsing import is_integral, strict_integer
from starmart.operators.keys import number_rows
from starmart.session import broadcast_if_small, broadcast_limit, checkpoint_dir
from starmart.spec import DimensionSpec, Star, StarSpec


class MissingColumnsError(ValueError):
    """Raised when configured columns are absent from the input."""


# Type names a spec may use, with their Spark types.
TYPE_NAMES = {
    "boolean": BooleanType(),
    "tinyint": ByteType(),
    "byte": ByteType(),
    "smallint": ShortType(),
    "short": ShortType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def data_type(type_name: str | DataType) -> DataType:
    """The Spark type of a spec's type name (``int``, ``bigint``, ``string``, ...)."""
    if isinstance(type_name, DataType):
        return type_name
    try:
        return TYPE_NAMES[type_name.strip().lower()]
    except KeyError:
        raise ValueError(f"unknown type name {type_name!r}; use one of {sorted(TYPE_NAMES)}") from None


def column_lookup(df: DataFrame) -> dict[str, str]:
    """Upper-cased name → actual name, for matching headers ignoring case."""
    return {c.upper(): c for c in df.columns}


def typed_column(
    df: DataFrame,
    name: str,
    type_name: str | DataType,
    on_error: str = "raise",
    schema: StructType | None = None,
) -> Column:
    """Column ``name`` of ``df`` (matched ignoring case) cast to ``type_name``.

    ``on_error='raise'`` fails the job on a value that does not convert
    (session ANSI rules); ``'null'`` turns it into NULL.  Text converted to an
    integer type must be an optional sign and digits: '1.5' is not truncated.
    ``schema`` is ``df.schema`` when the caller already has it (resolving a
    schema analyses the whole plan).
    """
    schema = schema if schema is not None else df.schema
    fields = {f.name.upper(): f for f in schema.fields}
    source = fields[name.upper()]
    target = data_type(type_name)
    src = F.col(f"`{source.name}`")
    if isinstance(source.dataType, StringType) and is_integral(target):
        parsed = strict_integer(src, target)
        if on_error == "null":
            value = parsed
        else:
            value = F.when(
                src.isNotNull() & parsed.isNull(),
                F.raise_error(F.concat(F.lit(f"cannot convert {name} value to {target.simpleString()}: "), src)),
            ).otherwise(parsed)
    elif on_error == "null":
        value = src.try_cast(target)
    else:
        value = src.cast(target)
    return value.alias(name)


def cast_project(
    df: DataFrame,
    fields: Sequence[tuple[str, str]],
    on_error: str = "raise",
    missing: str = "raise",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select, cast and alias the configured ``(column, type)`` fields.

    Names match ignoring case.  ``missing='raise'`` lists every absent column
    in one error; ``'null'`` yields typed NULLs for them.  ``keep`` columns are
    carried through unchanged (e.g. the fact's ordering columns).
    """
    schema = df.schema
    lookup = {f.name.upper(): f.name for f in schema.fields}
    seen: dict[str, str] = {}
    for name, type_name in fields:
        seen.setdefault(name, type_name)
    absent = [n for n in [*seen, *keep] if n.upper() not in lookup]
    if absent and missing == "raise":
        raise MissingColumnsError(f"input lacks configured columns: {', '.join(absent)}")
    out = []
    for name in keep:
        if name not in seen:
            actual = lookup.get(name.upper())
            out.append(F.col(f"`{actual}`").alias(name) if actual else F.lit(None).alias(name))
    for name, type_name in seen.items():
        if name.upper() in lookup:
            out.append(typed_column(df, name, type_name, on_error, schema))
        else:
            out.append(F.lit(None).cast(data_type(type_name)).alias(name))
    return df.select(*out)


def star_fields(spec: StarSpec) -> list[tuple[str, str]]:
    """Every typed field a star needs: dimension fields, then measures."""
    fields: list[tuple[str, str]] = []
    for d in spec.dimensions:
        fields.extend(d.fields)
    fields.extend(spec.measures)
    return fields


def members(df: DataFrame, dim: DimensionSpec) -> DataFrame:
    """Distinct tuples of a dimension's (already typed) columns; NULL is a member."""
    return df.select(*dim.columns).distinct()


def dimension_schema(dim: DimensionSpec) -> StructType:
    return StructType(
        [StructField(c, data_type(t), True) for c, t in dim.fields] + [StructField("id", LongType(), False)]
    )


def _complete(df: DataFrame, dim: DimensionSpec, available: set[str]) -> bool:
    return all(c in available for c in dim.columns)


def _grouped_members(typed: DataFrame, dimensions: Sequence[DimensionSpec]):
    """The materialised grouping-sets members table, its columns and each set's id."""
    all_cols: list[str] = []
    for d in dimensions:
        for c in d.columns:
            if c not in all_cols:
                all_cols.append(c)
    width = len(all_cols)
    gids = {d.name: sum(1 << (width - 1 - i) for i, c in enumerate(all_cols) if c not in d.columns) for d in dimensions}
    checkpoint_dir(typed.sparkSession)
    grouped = (
        typed.select(*all_cols)
        .groupingSets([list(d.columns) for d in dimensions], *all_cols)
        .agg(F.grouping_id().alias("__gid"))
        .checkpoint(eager=True)
    )
    by_gid = {r["__gid"]: r["n"] for r in grouped.groupBy("__gid").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = {d.name: by_gid.get(gids[d.name], 0) for d in dimensions}
    return grouped, all_cols, gids, counts


def dimension_members(
    typed: DataFrame,
    dimensions: Sequence[DimensionSpec],
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Distinct members of several dimensions from one pass over ``typed``.

    One ``groupingSets`` aggregation with one set per dimension; the sets are
    told apart by ``grouping_id()`` (never by NULL tests, since NULL is a real
    member).  The member table is small, so it is materialised once and every
    dimension reads it instead of the input.  Returns the members of each
    dimension and their counts.
    """
    dimensions = list(dimensions)
    if not dimensions:
        return {}, {}
    grouped, _, gids, counts = _grouped_members(typed, dimensions)
    found = {d.name: grouped.where(F.col("__gid") == gids[d.name]).select(*d.columns) for d in dimensions}
    return found, counts


def _numbered_members(
    grouped: DataFrame,
    all_cols: Sequence[str],
    dimensions: Sequence[DimensionSpec],
    gids: dict[str, int],
    counts: dict[str, int],
    starts: dict[str, int] | None = None,
) -> dict[str, DataFrame]:
    """Ids for the members of all dimensions from one distributed numbering.

    Rows are numbered by grouping set, then by the set's own columns; taking
    off the members of earlier sets leaves each dimension ``1..n``, or from its
    place in ``starts`` on.
    """
    gid = F.col("__gid")
    order = [gid]
    for d in dimensions:
        places = [all_cols.index(c) for c in d.columns]
        if places != sorted(places):
            order += [F.when(gid == gids[d.name], F.col(c)).asc_nulls_first() for c in d.columns]
    # In each set the columns of other sets are NULL, so they don't change its order.
    order += [F.col(c).asc_nulls_first() for c in all_cols]
    earlier, shift = 0, F.lit(0)
    for d in sorted(dimensions, key=lambda d: gids[d.name]):
        first = starts[d.name] if starts else 1
        shift = F.when(gid == gids[d.name], F.lit(first - 1 - earlier)).otherwise(shift)
        earlier += counts[d.name]
    numbered = number_rows(grouped, order).withColumn("id", (F.col("id") + shift).cast("long"))
    return {d.name: numbered.where(gid == gids[d.name]).select(*d.columns, "id") for d in dimensions}


def build_dimensions(
    typed: DataFrame,
    spec: StarSpec,
    available: Iterable[str] | None = None,
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Every dimension of ``spec`` from a typed input, with ids 1..n.

    ``typed`` holds the dimension fields already cast (see
    :func:`cast_project`).  ``available`` names the columns the raw input
    really has; a dimension with an absent column gets an empty table (its
    keys will all be NULL), never a partial tuple.  Returns the dimension
    DataFrames (fields in order, then ``id``) and their member counts.

    All dimensions are numbered together, in one distributed numbering
    whatever their sizes.
    """
    spark = typed.sparkSession
    available = set(available) if available is not None else set(typed.columns)
    built = [d for d in spec.dimensions if _complete(typed, d, available)]
    dims: dict[str, DataFrame] = {}
    sizes: dict[str, int] = {}
    for d in spec.dimensions:
        if d not in built:
            dims[d.name] = spark.createDataFrame([], dimension_schema(d))
            sizes[d.name] = 0
    if not built:
        return dims, sizes
    grouped, all_cols, gids, counts = _grouped_members(typed, built)
    dims |= _numbered_members(grouped, all_cols, built, gids, counts)
    sizes |= {d.name: counts[d.name] for d in built}
    return dims, sizes


def lookup_key(
    fact: DataFrame,
    dim_df: DataFrame,
    dim: DimensionSpec,
    n_members: int | None = None,
    null_keys: str = "unmatched",
    available: Iterable[str] | None = None,
) -> DataFrame:
    """Add ``ID_<dimension>`` to ``fact`` by a left equi-join on the dimension's fields.

    Rows whose tuple has a NULL part get a NULL key (``null_keys='unmatched'``,
    plain equality) or the NULL member's id (``'match'``, null-safe equality).
    The row count never changes: dimension tuples are distinct.  When one of
    the dimension's columns is absent (``available``), the key is a typed NULL
    and no join is made on the remaining part.  The natural-key columns stay
    on the fact (other dimensions may share them); drop them after the last
    lookup.
    """
    key = dim.key_column
    if available is not None and not all(c in set(available) for c in dim.columns):
        return fact.withColumn(key, F.lit(None).cast("long"))
    renamed = dim_df.select(*[F.col(c).alias(f"__d_{c}") for c in dim.columns], F.col("id").alias(key))
    right = broadcast_if_small(renamed, n_members)
    if null_keys == "match":
        cond = [fact[c].eqNullSafe(right[f"__d_{c}"]) for c in dim.columns]
    elif null_keys == "unmatched":
        cond = [fact[c] == right[f"__d_{c}"] for c in dim.columns]
    else:
        raise ValueError(f"unknown null_keys {null_keys!r}")
    joined = fact.join(right, cond, "left")
    return joined.drop(*[f"__d_{c}" for c in dim.columns])


def resolve_keys(
    fact: DataFrame,
    dims: dict[str, DataFrame],
    spec: StarSpec,
    sizes: dict[str, int] | None = None,
    null_keys: str = "unmatched",
    available: Iterable[str] | None = None,
) -> DataFrame:
    """Look every dimension's id up, preserving the row count.

    Several dimensions too large to broadcast would each shuffle the fact.
    Instead their keys are looked up for the distinct combinations of their
    columns, which are then joined to the fact once.
    """
    sizes = dict(sizes or {})
    available = None if available is None else set(available)
    present = [d for d in spec.dimensions if available is None or _complete(fact, d, available)]
    for d in present:
        if sizes.get(d.name) is None:
            sizes[d.name] = dims[d.name].count()
    large = [d for d in present if sizes[d.name] > broadcast_limit(fact.sparkSession)]
    if len(large) < 2:
        large = []
    for d in spec.dimensions:
        if d not in large:
            fact = lookup_key(fact, dims[d.name], d, sizes.get(d.name), null_keys, available)
    if large:
        columns = list(dict.fromkeys(c for d in large for c in d.columns))
        found = fact.select(*columns).distinct()
        for d in large:
            found = lookup_key(found, dims[d.name], d, sizes[d.name], null_keys)
        found = found.select(*[F.col(c).alias(f"__c_{c}") for c in columns], *[d.key_column for d in large])
        same = [fact[c].eqNullSafe(found[f"__c_{c}"]) for c in columns]
        fact = fact.join(found, same, "left").drop(*[f"__c_{c}" for c in columns])
    return fact


def fact_project(df: DataFrame, spec: StarSpec, on_error: str = "raise", missing: str = "raise") -> DataFrame:
    """Natural keys and measures the fact needs, each cast to its declared type."""
    return cast_project(df, star_fields(spec), on_error=on_error, missing=missing, keep=spec.order_by)


def conform(fact: DataFrame, spec: StarSpec) -> DataFrame:
    """Published column order: id (when present), measures, dimension keys."""
    cols = [c for c in spec.fact_columns if c in fact.columns]
    return fact.select(*cols)


def build_fact(
    typed: DataFrame,
    dims: dict[str, DataFrame],
    spec: StarSpec,
    sizes: dict[str, int] | None = None,
    row_ids: bool = True,
    id_start: int = 1,
    null_keys: str = "unmatched",
    available: Iterable[str] | None = None,
) -> DataFrame:
    """One fact row per input row: measures, dimension keys and (optionally) a serial id.

    The serial id numbers rows ``id_start..`` in ``spec.order_by`` order; it
    is assigned before the lookups so the ordering columns can be dropped.
    """
    if row_ids:
        order = list(spec.order_by) or [c for c in typed.columns]
        typed = number_rows(typed, order, "id", id_start)
    fact = resolve_keys(typed, dims, spec, sizes, null_keys, available)
    return conform(fact, spec)


def build_star(
    df: DataFrame,
    spec: StarSpec,
    row_ids: bool = True,
    on_error: str = "raise",
    missing: str = "raise",
    null_keys: str = "unmatched",
) -> Star:
    """Dimensions and fact of ``spec`` over ``df``.

    With ``missing='null'`` absent measures are typed NULLs and a dimension
    with an absent column is empty, its key NULL on every fact row.
    """
    typed = fact_project(df, spec, on_error=on_error, missing=missing)
    lookup = column_lookup(df)
    available = [c for c, _ in star_fields(spec) if c.upper() in lookup]
    dims, sizes = build_dimensions(typed, spec, available)
    fact = build_fact(typed, dims, spec, sizes, row_ids=row_ids, null_keys=null_keys, available=available)
    return Star(spec, dims, fact, sizes)
