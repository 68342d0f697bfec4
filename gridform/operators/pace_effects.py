"""Pace taken apart by least squares: driver from circuit, and tyre wear from fuel load.

Each fit covers one championship season or one race, which the sport keeps small, so Spark deals the groups out and a
task solves each on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.functions.columns import trimmed
from gridform.operators.history import SEASON
from gridform.session import equip_workers

#: Singular values below this share of the largest count as zero.
RANK_TOLERANCE = 1e-9
#: A coefficient that other solutions of equal fit change by more than this is not determined.
FREE = 1e-6


def linked_groups(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each number in ``left`` (0 up) the smallest one that it is linked with through shared numbers in ``right``."""
    group = np.arange(left.max(initial=-1) + 1)
    while True:
        least = np.full(right.max(initial=-1) + 1, len(group))
        np.minimum.at(least, right, group[left])
        new = group.copy()
        np.minimum.at(new, left, least[right])
        if (new == group).all():
            return group
        group = new


def season_effects(observed: pd.DataFrame) -> pd.DataFrame:
    """Fit ``lap_s`` as a race effect plus a driver effect; ``observed`` has one row per ``race_id`` and ``driver_id``.

    Races that no shared driver links, not even through other races, are fitted apart.  ``neutral_lap_s`` is the mean lap to be expected
    of a driver over all races of the group."""
    races, race = np.unique(observed["race_id"], return_inverse=True)
    drivers, driver = np.unique(observed["driver_id"], return_inverse=True)
    group, rows = linked_groups(race, driver), np.arange(len(observed))
    design = np.zeros((len(observed), len(races) + len(drivers)))
    design[rows, race] = design[rows, len(races) + driver] = 1
    # Of all solutions the shortest one; sums of a driver's and a linked race's effect are the same in each.
    usual = observed["lap_s"].mean()
    effects = np.linalg.lstsq(design, observed["lap_s"].to_numpy() - usual, rcond=RANK_TOLERANCE)[0]
    sizes = np.bincount(group, minlength=len(races))
    means = np.bincount(group, effects[:len(races)], len(races)) / np.maximum(sizes, 1)
    own = np.zeros(len(drivers), np.int64)
    own[driver] = group[race]
    return pd.DataFrame({"driver_id": drivers, "races": np.bincount(driver), "group_races": sizes[own],
                         "neutral_lap_s": usual + effects[len(races):] + means[own]})


def track_neutral_pace(annotated: DataFrame, calendar: DataFrame) -> DataFrame:
    """Season pace of every driver as if they had run all races, from the mean of each race's green laps.

    Every race of a driver weighs the same; only completed races count."""
    done = calendar.where(F.col("status") == "completed").select("race_id", *SEASON)
    means = annotated.where("is_green").groupBy("race_id", "driver_id").agg(F.avg("lap_time_s").alias("lap_s")).join(done, "race_id")

    equip_workers(annotated.sparkSession)

    def fit(season: tuple, observed: pd.DataFrame) -> pd.DataFrame:
        return season_effects(observed).assign(championship=season[0], season=season[1])

    return means.groupBy(*SEASON).applyInPandas(
        fit, "championship string, season int, driver_id bigint, races bigint, group_races bigint, neutral_lap_s double")


def determined_fit(columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Least-squares coefficients of ``columns``; NaN where the rows do not determine one."""
    lengths = np.sqrt((columns ** 2).sum(0))
    scaled = columns / np.where(lengths > 0, lengths, 1)
    left, sizes, right = np.linalg.svd(scaled, full_matrices=len(columns) < columns.shape[1])
    rank = int((sizes > RANK_TOLERANCE * max(1.0, sizes.max(initial=0))).sum())
    found = right[:rank].T @ (left[:, :rank].T @ values / sizes[:rank])
    free = np.sqrt((right[rank:] ** 2).sum(0)) > FREE
    return np.where(free | (lengths == 0), np.nan, found / np.where(lengths > 0, lengths, 1))


def tyre_effects(laps: pd.DataFrame) -> pd.DataFrame:
    """Wear of each compound and the fuel effect in one race, in seconds a lap.

    A lap time is a constant per driver, fuel times the lap number, a constant per compound, and the compound's wear times the tyre's
    age.  The drivers' constants are taken out first by subtracting each driver's means."""
    compounds, compound = np.unique(laps["compound"], return_inverse=True)
    own = (compound[:, None] == np.arange(len(compounds))).astype(float)
    columns = np.column_stack([laps["lap_number"], own, own * laps["tyre_life"].to_numpy()[:, None], laps["lap_time_s"]]).astype(float)
    _, driver = np.unique(laps["driver_id"], return_inverse=True)
    sums = np.zeros((driver.max() + 1, columns.shape[1]))
    np.add.at(sums, driver, columns)
    centred = columns - (sums / np.bincount(driver)[:, None])[driver]
    centred[np.abs(centred) <= 1e-12 * np.abs(columns).max(0)] = 0  # what rounding leaves of equal values
    found = determined_fit(centred[:, :-1], centred[:, -1])
    return pd.DataFrame({"compound": compounds, "laps": np.bincount(compound), "wear_s_per_lap": found[1 + len(compounds):],
                         "fuel_s_per_lap": found[0]})


def tyre_compound_model(annotated: DataFrame) -> DataFrame:
    """Tyre wear by compound for each race, from green laps after the first whose compound and tyre age are known.

    ``annotated`` carries ``compound`` and ``tyre_life``.  Compounds are told apart in upper case without surrounding white space.  A
    coefficient that the laps do not determine is null."""
    usable = annotated.where("is_green and lap_number > 1").withColumn("compound", F.upper(trimmed("compound")))
    usable = usable.where((F.col("compound") != "") & F.col("tyre_life").isNotNull() & ~F.isnan("tyre_life"))

    equip_workers(annotated.sparkSession)

    def fit(race: tuple, laps: pd.DataFrame) -> pd.DataFrame:
        return tyre_effects(laps).assign(race_id=race[0])

    fitted = usable.select("race_id", "driver_id", "lap_number", "lap_time_s", "compound", "tyre_life").groupBy("race_id").applyInPandas(
        fit, "race_id bigint, compound string, laps bigint, wear_s_per_lap double, fuel_s_per_lap double")
    return fitted.select("race_id", "compound", "laps", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("wear_s_per_lap", "fuel_s_per_lap")])
