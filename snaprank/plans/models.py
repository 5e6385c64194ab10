"""Learned corrections of PM2.5 forecasts.

``pm25_final_forecast_model`` learns the final PM2.5 forecast of an hour
(the value of the newest run that forecast it) from an earlier run's value
for that hour, how many runs ahead of the final one it was issued, the hour
of day and the location. Training pairs come from the whole air log with
one window over (location, hour); the model is Spark ML linear regression,
fitted with a distributed pass over the pairs (the Gram matrix is summed
across tasks), so its cost grows linearly with the log.

Pairs are split by target (location, hour), so every pair of one target
lies on the same side and the held-out score is not helped by seeing the
same final value in training. The job reports error on both sides next to
the persistence baseline (earlier forecast taken as final).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.plans.revisions import hourly_pm25_values
from snaprank.session import materialize

HOLDOUT = 0.2
HASHED_COLUMNS = 1024
METRICS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("pairs", T.LongType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
])


def final_forecast_pairs(values: DataFrame, holdout: float = HOLDOUT) -> DataFrame:
    """(city, ts, run_ts, runs_ahead, forecast, final, hour, split) for every non-final run."""
    w = Window.partitionBy("city", "ts").orderBy(F.col("run_ts").desc())
    ranked = values.select("city", "ts", "run_ts", F.col("value").alias("forecast"),
                           (F.row_number().over(w) - 1).alias("runs_ahead"),
                           F.first("value").over(w).alias("final"))
    # A uniform number in [0, 1) per target from its hash decides the side.
    u = F.pmod(F.xxhash64("city", "ts"), F.lit(1 << 24)).cast("double") / F.lit(float(1 << 24))
    return ranked.where(F.col("runs_ahead") > 0).select(
        "city", "ts", "run_ts", F.col("runs_ahead").cast("double").alias("runs_ahead"),
        "forecast", "final", F.hour("ts").cast("string").alias("hour"),
        F.when(u < F.lit(holdout), "test").otherwise("train").alias("split"))


def final_forecast_pipeline() -> Pipeline:
    """Linear model on forecast, runs ahead, their product, hour of day and location.

    Hours and locations are hashed into a fixed number of columns, so neither
    the model's size nor the way it is solved depends on how many there are.
    """
    stages = [
        FeatureHasher(inputCols=["hour", "city"], outputCol="_hashed", numFeatures=HASHED_COLUMNS),
        VectorAssembler(inputCols=["forecast", "runs_ahead", "_lead_x_forecast", "_hashed"], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="final", predictionCol="predicted",
                         regParam=1e-6, elasticNetParam=0.0, solver="normal"),
    ]
    return Pipeline(stages=stages)


def with_interaction(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("_lead_x_forecast", F.col("forecast") * F.col("runs_ahead"))


def fit_final_forecast(pairs: DataFrame) -> PipelineModel:
    return final_forecast_pipeline().fit(with_interaction(pairs.where(F.col("split") == "train")))


def score(predicted: DataFrame) -> DataFrame:
    """RMSE and MAE per split for the model and the persistence baseline."""
    err_model = F.col("predicted") - F.col("final")
    err_base = F.col("forecast") - F.col("final")
    g = predicted.groupBy("split").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sqrt(F.avg(err_model * err_model)).alias("m_rmse"), F.avg(F.abs(err_model)).alias("m_mae"),
        F.sqrt(F.avg(err_base * err_base)).alias("b_rmse"), F.avg(F.abs(err_base)).alias("b_mae"))
    return g.select("split", "pairs", F.inline(F.array(
        F.struct(F.lit("linear").alias("model"), F.col("m_rmse").alias("rmse"), F.col("m_mae").alias("mae")),
        F.struct(F.lit("persistence").alias("model"), F.col("b_rmse").alias("rmse"),
                 F.col("b_mae").alias("mae"))))).select("model", "split", "pairs", "rmse", "mae")


def pm25_final_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the final-forecast model on the air log and report train and held-out error."""
    pairs = materialize(final_forecast_pairs(hourly_pm25_values(spark, root)))
    model = fit_final_forecast(pairs)
    return score(model.transform(with_interaction(pairs)))
