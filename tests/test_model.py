import pytest
from pyspark.sql import functions as F

from gridform.config import ModelSettings
from gridform.operators.model import TooFewTrainingRows, fit_medians, fit_pace_model, impute, training_rows


def test_too_few_training_rows(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(4)] + [(9, None)], "driver_id bigint, season_avg_lap_s double")
    with pytest.raises(TooFewTrainingRows):
        training_rows(df)
    more = df.union(spark.createDataFrame([(5, 5.0)], df.schema))
    assert training_rows(more).count() == 5


def test_medians_fitted_on_training_rows_only(spark):
    train = spark.createDataFrame([(1.0, 1.0), (2.0, None), (4.0, None), (8.0, None), (None, None)],
                                  "a double, b double")
    medians = fit_medians(train.where(F.col("b").isNull() | F.col("b").isNotNull()), ["a", "b"])
    assert medians == {"a": 3.0, "b": 1.0}
    allnull = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, c double")
    assert fit_medians(allnull, ["a", "c"]) == {"a": 2.0}
    rows = spark.createDataFrame([(100.0,), (None,)], "a double")
    assert [r.a for r in impute(rows, {"a": 3.0}, []).collect()] == [100.0, 3.0]


@pytest.mark.parametrize("parts", [2, 1000])
def test_medians_equal_sorted_values(spark, parts):
    columns = {"odd": [3.0, -1.0, 7.5, 1e12, 0.1], "even": [4.0, 4.0, -2.0, 9.0, None], "tied": [5.0, 5.0, 5.0, 1.0, 9.0], "none": [None] * 5}
    train = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    assert fit_medians(train, list(columns), parts) == {"odd": 3.0, "even": 4.0, "tied": 5.0}


def test_boosted_trees_fit_beats_the_mean_and_repeats(spark):
    rows = [(i, 80.0 + (i % 7) * 1.5, float(i % 3), 80.0 + (i % 7) * 1.5) for i in range(60)]
    df = spark.createDataFrame(rows, "driver_id bigint, x double, y double, season_avg_lap_s double")
    train = training_rows(df)
    # Fewer trees than the default keep this test of the mechanics quick.
    settings = ModelSettings(n_trees=20)
    model = fit_pace_model(train, ["x", "y"], settings)
    pred = model.predict(train, ["driver_id", "label"]).collect()
    err = sum((r.predicted_pace_s - r.label) ** 2 for r in pred)
    mean = sum(r.label for r in pred) / len(pred)
    base = sum((r.label - mean) ** 2 for r in pred)
    assert err < base
    again = fit_pace_model(train, ["x", "y"], settings).predict(train, ["driver_id"]).collect()
    assert sorted((r.driver_id, r.predicted_pace_s) for r in again) == sorted(
        (r.driver_id, r.predicted_pace_s) for r in pred)
