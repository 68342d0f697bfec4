"""Track attributes of each race.

``circuits`` is a fixed dimension (one row per track), so it is joined to
races by broadcast after a row-count check, and its attribute ranges are one
aggregate row read back as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.sources.tables import bounded_broadcast

# Downforce class used when a track is unknown or has no class.
DEFAULT_DOWNFORCE = 2
# Attribute of the circuits table -> name of its normalised column.
NORMALISED_ATTRIBUTES = {
    "energy_pct": "energy_norm",
    "full_throttle_pct": "full_throttle_norm",
    "throttle_recovery_ratio": "ratio_norm",
    "recovery_index": "recovery_index_norm",
}
# Largest circuits table that is broadcast without question.
MAX_BROADCAST_TRACKS = 100_000


def track_profiles(calendar: DataFrame, circuits: DataFrame) -> DataFrame:
    """One row per race: its circuit's downforce class (default 2) and the four
    energy and throttle attributes (null when the circuit is unknown)."""
    dims = bounded_broadcast(
        circuits.select("circuit_id", "downforce", *NORMALISED_ATTRIBUTES), MAX_BROADCAST_TRACKS)
    return calendar.select("race_id", "circuit_id").join(dims, "circuit_id", "left").select(
        "race_id", "circuit_id",
        F.coalesce(F.col("downforce"), F.lit(DEFAULT_DOWNFORCE)).alias("downforce_score"),
        *NORMALISED_ATTRIBUTES)


def attribute_ranges(circuits: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """(min, max) of each attribute over all circuits, nulls skipped: one
    aggregate row of the fixed-size dimension."""
    row = circuits.agg(*[e for a in NORMALISED_ATTRIBUTES
                         for e in (F.min(a).alias(f"min_{a}"), F.max(a).alias(f"max_{a}"))]).first()
    return {a: (row[f"min_{a}"], row[f"max_{a}"]) for a in NORMALISED_ATTRIBUTES}


def _normalised(col: Column, lo: float | None, hi: float | None) -> Column:
    if lo is None:
        return F.lit(None).cast("double")
    if hi == lo:
        # A constant attribute carries no information: 0.5 for all.
        return F.lit(0.5)
    return (col - F.lit(lo)) / F.lit(hi - lo)


def circuit_norms(circuits: DataFrame) -> DataFrame:
    """Each circuit's attributes min-max normalised against all circuits."""
    ranges = attribute_ranges(circuits)
    return circuits.select(
        "circuit_id",
        *[_normalised(F.col(a), *ranges[a]).alias(n) for a, n in NORMALISED_ATTRIBUTES.items()])


def track_normalisation(calendar: DataFrame, circuits: DataFrame) -> DataFrame:
    """One row per race with its track's normalised attributes.  Nulls are not
    filled: an unknown circuit or a null attribute gives null, except that a
    constant attribute gives 0.5 everywhere.  An attribute that no circuit has is null."""
    ranges = attribute_ranges(circuits)
    dims = bounded_broadcast(circuits.select("circuit_id", *NORMALISED_ATTRIBUTES),
                             MAX_BROADCAST_TRACKS)
    joined = calendar.select("race_id", "circuit_id").join(dims, "circuit_id", "left")
    return joined.select(
        "race_id",
        *[_normalised(F.col(a), *ranges[a]).alias(n) for a, n in NORMALISED_ATTRIBUTES.items()])


def attach_track_norms(df: DataFrame, circuits: DataFrame, circuit_col: str = "circuit_id") -> DataFrame:
    """Add the four normalised attributes of each row's circuit (broadcast)."""
    ranges = attribute_ranges(circuits)
    dims = bounded_broadcast(
        circuits.select(F.col("circuit_id").alias(circuit_col), *NORMALISED_ATTRIBUTES),
        MAX_BROADCAST_TRACKS)
    joined = df.join(dims, circuit_col, "left")
    return joined.select(
        *[c for c in df.columns],
        *[_normalised(F.col(a), *ranges[a]).alias(n) for a, n in NORMALISED_ATTRIBUTES.items()])


def attach_downforce(df: DataFrame, circuits: DataFrame, circuit_col: str = "circuit_id") -> DataFrame:
    """Add the downforce class of each row's circuit (2 when unknown)."""
    dims = bounded_broadcast(
        circuits.select(F.col("circuit_id").alias(circuit_col), "downforce"), MAX_BROADCAST_TRACKS)
    return df.join(dims, circuit_col, "left").withColumn(
        "downforce_score", F.coalesce(F.col("downforce"), F.lit(DEFAULT_DOWNFORCE))).drop("downforce")
