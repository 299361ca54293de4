"""The internet-access model, measured on schools held out of training."""

from __future__ import annotations

import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart.plans import internet_model as M


def test_held_out_schools_are_predicted_better_than_the_base_rate(spark, sf01):
    frame = M.model_frame(spark.read.parquet(os.path.join(sf01, "school_year.parquet")))
    labelled = frame.where(F.col("IN_INTERNET").isin(0, 1))
    # Hold out whole schools, chosen by a hash of the school code.
    held = F.abs(F.xxhash64("CO_ENTIDADE")) % 5 == 0
    train, test = labelled.where(~held), labelled.where(held)
    model = M.fit_internet_model(train)
    base = train.agg(F.avg("IN_INTERNET")).first()[0]
    scored = model.transform(test.withColumn("label", F.col("IN_INTERNET").cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    assert auc > 0.6
    joined = M.score(model, test).join(test.select(*M.KEY, "IN_INTERNET"), M.KEY)
    p = F.least(F.greatest(F.col("p_internet"), F.lit(1e-9)), F.lit(1 - 1e-9))
    y = F.col("IN_INTERNET")
    model_loss = joined.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]
    rate = test.agg(F.avg("IN_INTERNET")).first()[0]
    base_loss = -(rate * math.log(base) + (1 - rate) * math.log(1 - base))
    assert model_loss < base_loss


def test_scores_every_record_missing_the_flag(spark, sf01):
    sy = spark.read.parquet(os.path.join(sf01, "school_year.parquet"))
    out = M.internet_access_model(sy)
    missing = M.model_frame(sy).where(F.col("IN_INTERNET").isNull()).count()
    assert out.count() == missing
    assert out.where((F.col("p_internet") < 0) | (F.col("p_internet") > 1)).count() == 0
