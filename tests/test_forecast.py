"""The finishing-order forecast and the registered model ranking."""

import os

import pytest
from pyspark.sql import functions as F

from gridform.config import ModelSettings
from gridform.operators.ranking import pace_report_lines
from gridform.plans import forecast, model

FEW_TREES = ModelSettings(n_trees=15)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def predicted(spark, root):
    return forecast.finish_order_forecast(spark, root, settings=FEW_TREES).toPandas()


def test_forecast_fits_better_than_the_mean_and_orders_each_field(predicted):
    known = predicted[(predicted["split"] == "train") & predicted["finish_position"].notna()]
    assert ((known["finish_position"] - known["predicted_finish"]) ** 2).mean() <= known["finish_position"].var(ddof=0)
    assert predicted[predicted["split"] == "forecast"]["finish_position"].isna().all()
    for _, field in predicted.sort_values("predicted_position").groupby("race_id"):
        assert field["predicted_position"].tolist() == list(range(1, len(field) + 1))
        assert field["predicted_finish"].is_monotonic_increasing and field["split"].nunique() == 1


def test_results_of_held_out_races_change_no_prediction_but_forecasts(spark, root, predicted, scratch):
    held_out = predicted[predicted["split"] == "holdout"]["race_id"].unique().tolist()
    for name in os.listdir(root):
        if name != "race_classification.parquet":
            os.symlink(os.path.join(root, name), os.path.join(scratch, name))
    results = spark.read.parquet(os.path.join(root, "race_classification.parquet"))
    changed = F.when(F.col("race_id").isin(held_out), F.lit("1")).otherwise(F.col("position"))
    results.withColumn("position", changed).write.parquet(os.path.join(scratch, "race_classification.parquet"))
    again = forecast.finish_order_forecast(spark, scratch, settings=FEW_TREES).toPandas()
    both = predicted.merge(again, on=["race_id", "driver_id"])
    both = both[both["split_x"] != "forecast"]
    assert len(both) and both["predicted_finish_x"].to_numpy() == pytest.approx(both["predicted_finish_y"].to_numpy())


def test_model_ranking_lists_every_timed_entrant_in_order(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    ranking = model.model_ranking_all_targets(spark, small).toPandas()
    entrants = model.prediction_set_model(spark, small).toPandas()
    assert set(zip(ranking["race_id"], ranking["driver_id"])) == set(zip(entrants["race_id"], entrants["driver_id"]))
    for _, field in ranking.groupby("race_id"):
        ordered = field.sort_values(["predicted_pace_s", "qualifying_time_s"])
        assert ordered["predicted_position"].tolist() == list(range(1, len(field) + 1))


def test_report_lines_show_the_pace_to_three_decimals(spark):
    ranking = spark.createDataFrame([(1, p, "ABC" if p > 1 else None, "Some Name", "A Team With A Long Name", 90 + p / 8) for p in range(1, 12)],
                                    "race_id long, predicted_position int, driver string, full_name string, team string, predicted_pace_s double")
    lines = {(r.section, r.position): r for r in pace_report_lines(ranking).collect()}
    assert len(lines) == 3 + 10 + 11 and lines["podium", 1].driver is None
    assert lines["podium", 1].line == "🥇 P1: NA - Some Name (A Team With A Long Name)"
    assert lines["top10", 2].line == "2 | ABC | Some Name | A Team With A Long Name | 90.250"
    assert lines["full", 1].line == f" 1. NA  | {'Some Name':24} | A Team With A Long Name | 90.125s"
