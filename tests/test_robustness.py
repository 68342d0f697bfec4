"""Jobs fail loudly instead of returning part of a table."""

import os

import pytest
from pyspark.sql import functions as F

from gridform.functions.columns import lenient_number
from gridform.plans import ingest
from gridform.streaming.laps import run_until


def test_stream_over_its_time_limit_is_stopped_and_raises(spark, scratch):
    rates = spark.readStream.format("rate").load()
    query = rates.writeStream.format("noop").option("checkpointLocation", os.path.join(scratch, "state")).start()
    with pytest.raises(TimeoutError):
        run_until(query, timeout_s=0.5)
    assert not query.isActive


@pytest.mark.parametrize("column", ["lap_time_ms", "stint"])
def test_feed_without_a_required_column_is_an_error(spark, data_dir, scratch, column):
    laps = spark.read.parquet(os.path.join(data_dir, "sf0.001", "lap_timings.parquet")).limit(5)
    laps.drop(column).write.parquet(os.path.join(scratch, "lap_timings.parquet"))
    with pytest.raises(ValueError, match=column):
        ingest.lap_feed_ingest(spark, scratch)


def test_white_space_around_numbers_is_ignored(spark):
    rows = spark.createDataFrame([("\t7",), ("7.0\n",), (" 7 \t",), ("7 8",), ("\t",)], "text string")
    assert [r[0] for r in rows.select(lenient_number(F.col("text"))).collect()] == [7, 7, 7, None, None]
