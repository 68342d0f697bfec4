"""The pace model: training rows, median imputation, boosted trees, prediction.

One model is fitted on the entrants of all targets pooled.  By default the
label (past mean lap time) is also a feature, so in-sample fits track the
label closely; that fit must never be read as forecast accuracy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.config import ModelSettings
from gridform.operators.entrants import MODEL_FEATURES

LABEL = "season_avg_lap_s"


class TooFewTrainingRows(ValueError):
    """Raised when fewer training rows than the model needs are available."""


def training_rows(prediction_set: DataFrame, label: str = LABEL,
                  min_rows: int = ModelSettings.min_training_rows) -> DataFrame:
    """Entrants whose label is known, with ``label`` added; fewer than
    ``min_rows`` is an error.  The guard reads at most ``min_rows`` rows."""
    train = prediction_set.where(F.col(label).isNotNull()).withColumn("label", F.col(label))
    found = train.limit(min_rows).count()
    if found < min_rows:
        raise TooFewTrainingRows(f"{found} training rows; at least {min_rows} needed")
    return train


@dataclass
class _Search:
    """The range of values that holds the one at ``place`` (from 0) among a feature's sorted values."""

    feature: str
    place: int
    low: float
    high: float


def fit_medians(train: DataFrame, features: list[str], parts: int = 1000) -> dict[str, float]:
    """Exact median of each feature's non-null training values (the mean of the
    two middle values for an even count).  Features null in every training row
    are left out.

    The middle values are found by counting: each pass cuts the range that holds one into ``parts`` and goes on with the part it
    lies in, until all values there are equal.  No task or driver ever holds more than the counts."""
    values = train.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]))).where(F.col("value").isNotNull())
    ranges = values.groupBy("feature").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
    searches = [_Search(r.feature, place, r.low, r.high) for r in ranges for place in ((r.n - 1) // 2, r.n // 2)]
    while any(s.low < s.high for s in searches):
        open_ones = [(k, s.feature, s.low, s.high) for k, s in enumerate(searches) if s.low < s.high]
        asked = F.broadcast(train.sparkSession.createDataFrame(open_ones, "search int, feature string, low double, high double"))
        share = (F.col("value") - F.col("low")) / (F.col("high") - F.col("low"))
        found = values.join(asked, "feature").where(F.col("value").between(F.col("low"), F.col("high")))
        counts = found.groupBy("search", F.floor(share * (parts - 1)).alias("part")).agg(
            F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
        for k, *_ in open_ones:
            search = searches[k]
            for part in sorted((c for c in counts if c.search == k), key=lambda c: c.part):
                if search.place < part.n:
                    search.low, search.high = part.low, part.high
                    break
                search.place -= part.n
    middle = {c: [s.low for s in searches if s.feature == c] for c in features}
    return {c: sum(found) / 2 for c, found in middle.items() if found}


def impute(df: DataFrame, medians: dict[str, float], keep: list[str]) -> DataFrame:
    """Replace nulls of each fitted feature by its median; features without a
    median are dropped.  Features become doubles."""
    return df.select(*keep, *[F.coalesce(F.col(c).cast("double"), F.lit(v)).alias(c)
                             for c, v in medians.items()])


def medians_frame(spark, medians: dict[str, float]) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in medians.items()],
                                 "feature string, median double")


@dataclass
class PaceModel:
    model: GBTRegressionModel
    medians: dict[str, float]

    @property
    def features(self) -> list[str]:
        return list(self.medians)

    def predict(self, df: DataFrame, keep: list[str], output: str = "predicted_pace_s") -> DataFrame:
        filled = impute(df, self.medians, keep)
        vec = VectorAssembler(inputCols=self.features, outputCol="_features").transform(filled)
        self.model.setFeaturesCol("_features").setPredictionCol(output)
        return self.model.transform(vec).drop("_features")

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/model")
        spark = self.model.sparkSession if hasattr(self.model, "sparkSession") else None
        if spark is None:
            from pyspark.sql import SparkSession
            spark = SparkSession.getActiveSession()
        medians_frame(spark, self.medians).coalesce(1).write.mode("overwrite").parquet(f"{path}/medians")


def fit_pace_model(train: DataFrame, features: list[str] = MODEL_FEATURES,
                   settings: ModelSettings = ModelSettings()) -> PaceModel:
    """Median-impute the training rows and fit boosted regression trees
    (squared error) on them.  The training set is persisted for the
    iterations; intermediate predictions are checkpointed every
    ``checkpoint_interval`` trees to the session's checkpoint folder, so a lost
    executor does not replay the whole ensemble."""
    medians = fit_medians(train, features)
    filled = impute(train, medians, ["label"])
    vec = VectorAssembler(inputCols=list(medians), outputCol="_features").transform(filled)
    # Size the training partitions from the row count: a few large partitions
    # keep each of the many boosting passes cheap in scheduling overhead.
    rows = train.count()
    parts = max(1, math.ceil(rows / settings.rows_per_partition))
    vec = vec.select("_features", "label").repartition(parts).persist()
    try:
        gbt = GBTRegressor(
            featuresCol="_features", labelCol="label", lossType="squared",
            maxIter=settings.n_trees, maxDepth=settings.max_depth,
            stepSize=settings.learning_rate * settings.step_scale, seed=settings.seed,
            maxBins=settings.max_bins, checkpointInterval=settings.checkpoint_interval,
            cacheNodeIds=False)
        model = gbt.fit(vec)
    finally:
        vec.unpersist()
    return PaceModel(model, medians)
