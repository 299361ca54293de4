"""Declarative description of a star schema.

A :class:`StarSpec` is data, not code: the builder in
:mod:`starmart.operators.model` works on any flat table once it is told which
column tuples form dimensions and which columns are measures.  The two census
profiles at the bottom of this module are instances of it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Mapping, Sequence

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class DimensionSpec:
    """One dimension: a table name and its ordered ``(column, type)`` fields.

    Whether a dimension is numbered in one task or broadcast is decided from
    its measured member count when it is built, not declared here.
    """

    name: str
    fields: tuple[tuple[str, str], ...]

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.fields]

    @property
    def key_column(self) -> str:
        """Name of the foreign-key column that points at this dimension."""
        return f"ID_{self.name}"

    @staticmethod
    def single(column: str, type_name: str = "int") -> "DimensionSpec":
        """A one-column dimension named ``DIM_<column>``."""
        return DimensionSpec(f"DIM_{column}", ((column, type_name),))


@dataclass(frozen=True)
class StarSpec:
    """A fact table, its measures and its dimensions.

    ``order_by`` fixes the order in which fact rows are numbered 1..N (the
    ``id`` column, as a database serial key would assign it).  ``year_column``
    is the measure used to partition staged and published fact data.
    """

    fact_name: str
    measures: tuple[tuple[str, str], ...]
    dimensions: tuple[DimensionSpec, ...]
    order_by: tuple[str, ...] = ()
    year_column: str | None = None

    @property
    def measure_columns(self) -> list[str]:
        return [c for c, _ in self.measures]

    @property
    def key_columns(self) -> list[str]:
        return [d.key_column for d in self.dimensions]

    @property
    def fact_columns(self) -> list[str]:
        """Published fact layout: id, measures, then one key per dimension."""
        return ["id", *self.measure_columns, *self.key_columns]

    def dimension(self, name: str) -> DimensionSpec:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise KeyError(name)

    @staticmethod
    def from_dict(config: Mapping) -> "StarSpec":
        """Build a spec from a plain dict.

        ``{"fact": name, "measures": [[col, type], ...], "order_by": [...],
        "year_column": col, "dimensions": {name: [[col, type], ...] | col}}``;
        a bare column name stands for a one-column integer dimension.
        """
        dims = []
        for name, fields in config["dimensions"].items():
            if isinstance(fields, str):
                dims.append(DimensionSpec(name, ((fields, "int"),)))
            else:
                dims.append(DimensionSpec(name, tuple((f[0], f[1]) for f in fields)))
        return StarSpec(
            fact_name=config["fact"],
            measures=tuple((m[0], m[1]) for m in config["measures"]),
            dimensions=tuple(dims),
            order_by=tuple(config.get("order_by", ())),
            year_column=config.get("year_column"),
        )


@dataclass
class Star:
    """A built star: the spec, one DataFrame per dimension and the fact.

    ``sizes`` holds measured member counts per dimension; they prove the size
    bound that lets a dimension be broadcast in later joins.
    """

    spec: StarSpec
    dims: dict[str, DataFrame]
    fact: DataFrame
    sizes: dict[str, int] = field(default_factory=dict)


# ---------------------------------------------------------------------------
# Census profiles
# ---------------------------------------------------------------------------

# One-column dimensions of the school-year star (main load).
SCHOOL_YEAR_FLAG_DIMENSIONS = (
    "TP_DEPENDENCIA",
    "TP_LOCALIZACAO",
    "IN_ENERGIA_INEXISTENTE",
    "IN_ESGOTO_INEXISTENTE",
    "IN_BIBLIOTECA",
    "IN_REFEITORIO",
    "IN_COMPUTADOR",
    "IN_INTERNET",
)

# Measures of the school-year fact, in published order.
SCHOOL_YEAR_MEASURES = (
    "NU_ANO_CENSO",
    "NU_SALAS_EXISTENTES",
    "NU_SALAS_UTILIZADAS",
    "NU_COMPUTADOR",
    "NU_COMP_ADMINISTRATIVO",
    "NU_COMP_ALUNO",
    "NU_FUNCIONARIOS",
)

FACT_TABLE = "FACT_CENSO_ESCOLAR"

SCHOOL_YEAR_STAR = StarSpec(
    fact_name=FACT_TABLE,
    measures=tuple((m, "int") for m in SCHOOL_YEAR_MEASURES),
    dimensions=(
        DimensionSpec(
            "DIM_LOCAL",
            (("CO_UF", "int"), ("CO_MUNICIPIO", "int"), ("CO_REGIAO", "int")),
        ),
        *(DimensionSpec.single(c) for c in SCHOOL_YEAR_FLAG_DIMENSIONS),
    ),
    order_by=("NU_ANO_CENSO", "CO_ENTIDADE", "DT_RECEBIMENTO"),
    year_column="NU_ANO_CENSO",
)

# One-column dimensions of the wider star built from the yearly files.
CENSUS_FILE_FLAG_DIMENSIONS = (
    "TP_DEPENDENCIA",
    "TP_LOCALIZACAO",
    "IN_AGUA_POTAVEL",
    "IN_ENERGIA_INEXISTENTE",
    "IN_ESGOTO_INEXISTENTE",
    "IN_BANHEIRO",
    "IN_BIBLIOTECA",
    "IN_REFEITORIO",
    "IN_COMPUTADOR",
    "IN_INTERNET",
    "IN_EQUIP_NENHUM",
)

# Teacher and enrolment counts of the yearly files, in published order.
CENSUS_FILE_COUNTS = (
    "QT_DOC_BAS",
    "QT_DOC_INF",
    "QT_DOC_FUND",
    "QT_DOC_MED",
    "QT_MAT_BAS",
    "QT_MAT_INF",
    "QT_MAT_FUND",
    "QT_MAT_MED",
    "QT_MAT_BAS_ND",
    "QT_MAT_BAS_BRANCA",
    "QT_MAT_BAS_PRETA",
    "QT_MAT_BAS_PARDA",
    "QT_MAT_BAS_AMARELA",
    "QT_MAT_BAS_INDIGENA",
)

# Location tuple of the yearly files, kept as the text written in them.
CENSUS_FILE_LOCAL_FIELDS = ("NO_UF", "SG_UF", "CO_UF", "NO_MUNICIPIO", "CO_MUNICIPIO")

CENSUS_FILE_STAR = StarSpec(
    fact_name=FACT_TABLE,
    measures=tuple((m, "int") for m in (*CENSUS_FILE_COUNTS, "NU_ANO_CENSO")),
    dimensions=(
        DimensionSpec("DIM_LOCAL", tuple((c, "string") for c in CENSUS_FILE_LOCAL_FIELDS)),
        *(DimensionSpec.single(c) for c in CENSUS_FILE_FLAG_DIMENSIONS),
    ),
    order_by=("archive", "line_no"),
    year_column="NU_ANO_CENSO",
)


def with_dimensions(spec: StarSpec, dimensions: Sequence[DimensionSpec]) -> StarSpec:
    """A copy of ``spec`` with a different dimension list."""
    return StarSpec(spec.fact_name, spec.measures, tuple(dimensions), spec.order_by, spec.year_column)
