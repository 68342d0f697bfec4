"""Explicit schemas of the input tables, and the columns each reader needs.

Durations are BIGINT milliseconds; times are TIMESTAMP in UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

CIRCUITS = T.StructType([
    T.StructField("circuit_id", T.IntegerType()),
    T.StructField("circuit_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("downforce", T.IntegerType()),
    T.StructField("energy_pct", T.DoubleType()),
    T.StructField("full_throttle_pct", T.DoubleType()),
    T.StructField("throttle_recovery_ratio", T.DoubleType()),
    T.StructField("recovery_index", T.DoubleType()),
    T.StructField("length_km", T.DoubleType()),
])

RACE_CALENDAR = T.StructType([
    T.StructField("race_id", T.LongType()),
    T.StructField("championship", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("race_seq", T.IntegerType()),
    T.StructField("race", T.StringType()),
    T.StructField("circuit_id", T.IntegerType()),
    T.StructField("race_start", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

LAP_TIMINGS = T.StructType([
    T.StructField("lap_id", T.LongType()),
    T.StructField("race_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("driver", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("lap_number", T.IntegerType()),
    T.StructField("stint", T.IntegerType()),
    T.StructField("lap_time_ms", T.LongType()),
    T.StructField("sector1_ms", T.LongType()),
    T.StructField("sector2_ms", T.LongType()),
    T.StructField("sector3_ms", T.LongType()),
    T.StructField("compound", T.StringType()),
    T.StructField("tyre_life", T.DoubleType()),
    T.StructField("lap_start", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

RACE_CLASSIFICATION = T.StructType([
    T.StructField("race_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("driver", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("driver_number", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("grid", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("points", T.DoubleType()),
])

QUALIFYING_RESULTS = T.StructType([
    T.StructField("race_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("driver", T.StringType()),
    T.StructField("driver_number", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("q1_ms", T.LongType()),
    T.StructField("q2_ms", T.LongType()),
    T.StructField("q3_ms", T.LongType()),
    T.StructField("position", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("broadcast_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("team_color", T.StringType()),
])

DRIVER_ROSTER = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("driver", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("driver_number", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

PIT_VISITS = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("race_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("pit_in_at", T.TimestampType()),
    T.StructField("pit_out_at", T.TimestampType()),
    T.StructField("stationary_ms", T.LongType()),
])

TRACK_STATUS = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("race_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

SPRINT_CLASSIFICATION = T.StructType([
    T.StructField("race_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("driver", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("points", T.DoubleType()),
])

SCHEMAS = {
    "circuits": CIRCUITS,
    "race_calendar": RACE_CALENDAR,
    "lap_timings": LAP_TIMINGS,
    "race_classification": RACE_CLASSIFICATION,
    "qualifying_results": QUALIFYING_RESULTS,
    "driver_roster": DRIVER_ROSTER,
    "pit_visits": PIT_VISITS,
    "track_status": TRACK_STATUS,
    "sprint_classification": SPRINT_CLASSIFICATION,
}

# Columns without which a table cannot be used; every other column of a schema
# is optional and is read as typed nulls when a file lacks it.
REQUIRED = {
    "circuits": ["circuit_id"],
    "race_calendar": ["race_id", "championship", "season", "race_seq", "circuit_id", "status"],
    "lap_timings": ["race_id", "driver_id", "lap_number", "lap_time_ms", "stint"],
    "race_classification": ["race_id", "driver_id", "driver", "full_name", "driver_number",
                            "team", "position"],
    "qualifying_results": ["race_id", "driver_id", "driver", "position", "team", "full_name"],
    "driver_roster": ["change_id", "driver_id", "op", "changed_at"],
    "pit_visits": ["race_id", "driver_id", "pit_in_at", "pit_out_at"],
    "track_status": ["status_id", "race_id", "status", "changed_at"],
    "sprint_classification": ["race_id", "driver_id", "points"],
}

# The lap columns a feature build reads besides the required ones.
LAP_OPTIONAL = ["sector1_ms", "sector2_ms", "sector3_ms", "compound", "tyre_life"]
SECTOR_COLUMNS = ["sector1_ms", "sector2_ms", "sector3_ms"]
