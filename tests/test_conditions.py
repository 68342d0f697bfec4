"""Laps in their context, and the least-squares models over them; all rows are made up for the tests."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from gridform.operators import pace_effects
from gridform.operators.lap_context import annotated_laps
from gridform.schemas import PIT_VISITS, TRACK_STATUS
from tests.builders import T0, lap_rows, laps_frame


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def annotated(spark, visits=(), messages=()):
    # Laps 1 to 4 of races 1 and 2 start every 90 seconds from second 90 on and take exactly that long.
    laps = laps_frame(spark, lap_rows(1, 7, [[90.0] * 4]) + lap_rows(2, 7, [[90.0] * 4]))
    frames = [spark.createDataFrame(list(rows), schema) for rows, schema in ((visits, PIT_VISITS), (messages, TRACK_STATUS))]
    found = annotated_laps(laps, *frames).collect()
    return {(r.race_id, r.lap_number): r for r in found}


def test_pit_moments_at_a_lap_boundary_belong_to_the_later_lap(spark):
    visit = (1, 1, 7, at(180), at(270 - 1e-3), 2000)
    laps = annotated(spark, [visit, visit, (2, 1, 8, at(100), at(110), None), (3, 1, 7, at(400), None, None)])
    assert [k for k, r in laps.items() if r.pit_in] == [(1, 2), (1, 4)]
    assert [k for k, r in laps.items() if r.pit_out] == [(1, 2)]
    assert sorted(k for k, r in laps.items() if r.is_green) == [(1, 1), (1, 3), (2, 1), (2, 2), (2, 3), (2, 4)]


def test_status_holds_until_the_next_message(spark):
    messages = [(1, 1, " Safety_Car", at(180)), (2, 1, None, at(200)), (3, 1, "CLEAR ", at(270)),
                (4, 1, "yellow", at(300)), (5, 1, "clear", at(300))]  # of equal moments the larger id counts
    laps = annotated(spark, messages=messages)
    assert [k for k, r in laps.items() if r.neutralised] == [(1, 2)]
    laps = annotated(spark, messages=[(1, 1, "red_flag", at(359.999))])
    assert sorted(k for k, r in laps.items() if r.neutralised) == [(1, 3), (1, 4)]


def observed(rows):
    return pd.DataFrame(rows, columns=["race_id", "driver_id", "lap_s"])


def test_unlinked_races_are_fitted_apart():
    pick = np.random.default_rng(1)
    rows = [(race, driver, 80 + 3.0 * race + driver / 10 + pick.normal()) for race in range(6) for driver in range(8)
            if (race < 4) == (driver < 5) and pick.random() < 0.8]
    rows.append((9, 99, 70.0))
    found = pace_effects.season_effects(observed(rows)).set_index("driver_id")
    for races in ([0, 1, 2, 3], [4, 5], [9]):
        own = [r for r in rows if r[0] in races]
        drivers = sorted({r[1] for r in own})
        # A solver of its own for each group, with the first race's effect set to zero.
        design = np.array([[float(r[1] == d) for d in drivers] + [float(r[0] == k) for k in races[1:]] for r in own])
        effects = np.linalg.solve(design.T @ design, design.T @ [r[2] for r in own])
        assert found.loc[drivers, "neutral_lap_s"].to_numpy() == pytest.approx(effects[:len(drivers)] + effects[len(drivers):].sum() / len(races))
        assert set(found.loc[drivers, "group_races"]) == {len(races)}
    assert found.loc[99, "neutral_lap_s"] == pytest.approx(70.0)


def test_a_slow_race_changes_no_difference_between_drivers():
    rows = [(1, 1, 90.0), (1, 2, 91.0), (2, 1, 80.0), (2, 3, 82.5), (3, 2, 85.0), (3, 3, 85.5)]
    before = pace_effects.season_effects(observed(rows))["neutral_lap_s"]
    after = pace_effects.season_effects(observed([(r, d, s + 30 * (r == 2)) for r, d, s in rows]))["neutral_lap_s"]
    assert (after - before).to_numpy() == pytest.approx([10.0] * 3)


def test_tyre_effects_equal_a_dense_fit_and_undetermined_ones_are_missing():
    pick = np.random.default_rng(2)
    wear, rows = {"SOFT": 0.08, "HARD": 0.03}, []
    for driver in range(4):
        age = 1
        for lap in range(2, 40):
            age = 1 if lap == 15 + driver else age + 1
            compound = "SOFT" if lap < 15 + driver else "HARD"
            rows.append((driver, lap, compound, age, 90 + driver - 0.05 * lap + wear[compound] * age + 0.01 * pick.normal()))
    rows += [(0, 40, "WET", 3, 99.0), (1, 40, "ODD", 2, 95.0), (2, 41, "ODD", 2, 96.0)]
    laps = pd.DataFrame(rows, columns=["driver_id", "lap_number", "compound", "tyre_life", "lap_time_s"])
    found = pace_effects.tyre_effects(laps).set_index("compound")
    design = np.array([[d == k for k in range(4)] + [lap, c == "SOFT", c == "WET", c == "ODD", (c == "SOFT") * a, (c == "HARD") * a]
                       for d, lap, c, a, _ in rows], float)
    dense = np.linalg.lstsq(design, laps["lap_time_s"], rcond=None)[0]
    assert found.loc[["SOFT", "HARD"], "wear_s_per_lap"].to_numpy() == pytest.approx(dense[-2:])
    assert found["fuel_s_per_lap"].to_numpy() == pytest.approx([dense[4]] * 4)
    assert found.loc[["WET", "ODD"], "wear_s_per_lap"].isna().all()


def test_one_stint_each_tells_nothing_about_fuel_and_wear():
    rows = [(d, lap, "SOFT", lap + d, 90.0 + lap) for d in range(3) for lap in range(2, 9)]
    found = pace_effects.tyre_effects(pd.DataFrame(rows, columns=["driver_id", "lap_number", "compound", "tyre_life", "lap_time_s"]))
    assert found[["wear_s_per_lap", "fuel_s_per_lap"]].isna().all().all()


def test_season_job_returns_one_row_per_driver_and_season(spark, data_dir):
    from gridform.plans import conditions

    root = f"{data_dir}/sf0.001"
    pace = conditions.track_neutral_pace(spark, root).toPandas()
    assert not pace.duplicated(["championship", "season", "driver_id"]).any() and (pace["races"] <= pace["group_races"]).all()
    wear = conditions.tyre_compound_model(spark, root).toPandas()
    assert not wear.duplicated(["race_id", "compound"]).any() and (wear.groupby("race_id")["fuel_s_per_lap"].nunique(dropna=False) == 1).all()
