"""Internet access learned from other school figures, to score records that lack it.

Current records (latest revision per school and year) with IN_INTERNET 0 or
1 train a logistic regression (Spark MLlib: gradients are summed across
partitions, so training scales with the cluster); records whose IN_INTERNET
is NULL are then scored.  Features are built with column expressions only:

* each infrastructure flag as two indicators, value 1 and value missing;
* size counts as ``log1p`` of the count (markers of 88888 and above, and
  negative values, treated as missing) plus a missing indicator;
* administration and location codes one-hot encoded on their fixed code lists;
* the census year as a number (access grows year on year).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.records import current_records
from starmart.session import checkpoint_dir
from starmart.sources.tables import read_table

LABEL = "IN_INTERNET"
KEY = ["CO_ENTIDADE", "NU_ANO_CENSO"]

# Infrastructure flags used as predictors.
FLAGS = (
    "IN_AGUA_POTAVEL",
    "IN_ENERGIA_INEXISTENTE",
    "IN_ESGOTO_INEXISTENTE",
    "IN_BANHEIRO",
    "IN_BIBLIOTECA",
    "IN_REFEITORIO",
    "IN_COMPUTADOR",
    "IN_EQUIP_NENHUM",
)

# Size figures used as predictors.
COUNTS = (
    "NU_COMPUTADOR",
    "NU_COMP_ALUNO",
    "NU_FUNCIONARIOS",
    "NU_SALAS_EXISTENTES",
    "QT_MAT_BAS",
    "QT_DOC_BAS",
)

# Coded columns and the codes they take.
CODES = {"TP_DEPENDENCIA": (1, 2, 3, 4), "TP_LOCALIZACAO": (1, 2)}

MARKER = 88888


def _indicator(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("double")


def feature_columns() -> dict[str, Column]:
    cols: dict[str, Column] = {}
    for c in FLAGS:
        cols[f"{c}_yes"] = _indicator(F.col(c) == 1)
        cols[f"{c}_unknown"] = _indicator(F.col(c).isNull())
    for c in COUNTS:
        valid = F.col(c).isNotNull() & (F.col(c) >= 0) & (F.col(c) < MARKER)
        cols[f"{c}_log"] = F.when(valid, F.log1p(F.col(c).cast("double"))).otherwise(F.lit(0.0))
        cols[f"{c}_unknown"] = _indicator(~valid)
    for c, codes in CODES.items():
        for code in codes:
            cols[f"{c}_{code}"] = _indicator(F.col(c) == code)
    cols["year"] = F.col("NU_ANO_CENSO").cast("double")
    return cols


def model_frame(df: DataFrame) -> DataFrame:
    """Current records with the label and every feature column."""
    needed = [*KEY, LABEL, *FLAGS, *COUNTS, *CODES]
    cur = current_records(df, needed)
    feats = feature_columns()
    return cur.select(*KEY, F.col(LABEL), *[expr.alias(name) for name, expr in feats.items()])


def fit_internet_model(frame: DataFrame, reg: float = 0.01, iterations: int = 50) -> PipelineModel:
    """Fit on records whose IN_INTERNET is 0 or 1."""
    names = list(feature_columns())
    labelled = frame.where(F.col(LABEL).isin(0, 1)).withColumn("label", F.col(LABEL).cast("double"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="features"),
            LogisticRegression(maxIter=iterations, regParam=reg, featuresCol="features", labelCol="label"),
        ]
    )
    return pipeline.fit(labelled)


def score(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """CO_ENTIDADE, NU_ANO_CENSO, p_internet (probability of access) and predicted 0/1."""
    scored = model.transform(frame)
    return scored.select(
        *KEY,
        vector_to_array("probability")[1].alias("p_internet"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def internet_access_model(df: DataFrame) -> DataFrame:
    """Scores for the current records whose IN_INTERNET is missing.

    The feature table is materialised once (reliable checkpoint), so training
    and scoring share one reduction of the records to current revisions.
    """
    checkpoint_dir(df.sparkSession)
    frame = model_frame(df).checkpoint(eager=True)
    model = fit_internet_model(frame)
    return score(model, frame.where(F.col(LABEL).isNull()))


def run_internet_access_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return internet_access_model(read_table(spark, tables_dir, "school_year"))
