import pytest

from gridform.config import ScoreSettings
from gridform.operators.ranking import number_within, report_lines, score_order, top_k
from gridform.operators.scoring import SCALED_INPUTS, guardrails, reversed_minmax, score_entrants
from gridform.operators.tracks import attach_track_norms, circuit_norms, track_normalisation
from gridform.schemas import CIRCUITS

# Three made-up tracks with the attribute values of the scoring examples.
TRACKS = [(1, "Australia", "AU", 2, 35.4, 71.5, 2.02, 10.66, 5.3),
          (2, "China", "CN", 2, 66.3, 57.4, 0.87, 4.72, 5.4),
          (3, "Japan", "JP", None, 37.5, 68.3, 1.82, 10.58, 5.8)]


def test_minmax_scaling_examples(spark):
    df = spark.createDataFrame([(1, 1, 10.0), (1, 2, 20.0), (1, 3, 50.0), (1, 4, None),
                                (2, 1, 7.0), (2, 2, 7.0), (2, 3, None), (3, 1, None), (3, 2, None)],
                               "race_id bigint, driver_id bigint, x double")
    got = {(r.race_id, r.driver_id): r.r_x for r in reversed_minmax(df, ["x"]).collect()}
    assert got[(1, 1)] == 1.0 and got[(1, 2)] == 0.75 and got[(1, 3)] == 0.0
    assert got[(1, 4)] == pytest.approx(0.583333, abs=1e-6)
    assert all(got[(r, d)] == 0.5 for r, d in [(2, 1), (2, 2), (2, 3), (3, 1), (3, 2)])


def test_track_normalisation_examples(spark):
    norms = {r.circuit_id: r for r in circuit_norms(spark.createDataFrame(TRACKS, CIRCUITS)).collect()}
    j = norms[3]
    assert (j.energy_norm, j.full_throttle_norm, j.ratio_norm, j.recovery_index_norm) == pytest.approx(
        (0.067961, 0.773050, 0.826087, 0.986532), abs=1e-6)


def prediction_set(spark, rows, circuit=3):
    cols = ["race_id", "driver_id", "driver", "full_name", "team", "circuit_id"] + SCALED_INPUTS
    schema = ", ".join(f"{c} {'bigint' if c in ('race_id', 'driver_id') else 'int' if c == 'circuit_id' else 'string' if c in ('driver', 'full_name', 'team') else 'double'}" for c in cols)
    df = spark.createDataFrame([(1, i + 1, f"D{i}", f"N{i}", f"T{i}", circuit, *r) for i, r in enumerate(rows)],
                               schema)
    return attach_track_norms(df, spark.createDataFrame(TRACKS, CIRCUITS))


def test_single_entrant_example(spark):
    row = [80.0, 1.0] + [1.0] * 13
    (r,) = score_entrants(prediction_set(spark, [row])).collect()
    assert r.final_hybrid_score == pytest.approx(0.453836, abs=1e-6)
    assert r.guardrail_penalty == pytest.approx(-0.015)
    assert r.adjusted_race_score == pytest.approx(0.468836, abs=1e-6)


def test_reliability_inversion_example(spark):
    first = [80.0, 1.0] + [1.0] * 9 + [60.0] + [1.0] * 3
    second = [81.0, 2.0] + [2.0] * 9 + [30.0] + [2.0] * 3
    got = {r.driver_id: r for r in score_entrants(prediction_set(spark, [first, second])).collect()}
    assert (got[1].reliability_score, got[2].reliability_score) == (0.0, 1.0)
    assert got[1].final_hybrid_score == pytest.approx(0.867531, abs=1e-6)
    assert got[2].final_hybrid_score == pytest.approx(0.040140, abs=1e-6)
    assert got[1].adjusted_race_score == pytest.approx(0.882531, abs=1e-6)
    assert got[2].adjusted_race_score == pytest.approx(0.020140, abs=1e-6)
    forward = {r.driver_id: r.reliability_score for r in
               score_entrants(prediction_set(spark, [first, second]),
                              ScoreSettings(reliability_forward=True)).collect()}
    assert forward == {1: 1.0, 2: 0.0}


def test_unknown_track_gives_null_scores_and_grid_order(spark):
    rows = [[80.0 + i, float(3 - i)] + [float(i)] * 13 for i in range(3)]
    scored = score_entrants(prediction_set(spark, rows, circuit=99))
    ranked = number_within(scored, score_order(), "predicted_position").collect()
    assert all(r.adjusted_race_score is None for r in ranked)
    assert sorted((r.predicted_position, r.qualifying_position) for r in ranked) == [(1, 1.0), (2, 2.0), (3, 3.0)]


def test_guardrail_rules_table(spark):
    cases = [(0.9, 0.9, 4, -0.015), (0.8, 0.8, 5, 0.0), (0.7, 0.1, 1, 0.0), (0.5, 0.5, 10, 0.0),
             (0.3, 0.7, 9, 0.035), (0.2, 0.3, 8, 0.020), (0.1, 0.2, 11, 0.055)]
    df = spark.createDataFrame([(1, i, t, d, float(p), 1.0) for i, (t, d, p, _) in enumerate(cases)],
                               "race_id bigint, driver_id bigint, team_strength_score double, "
                               "driver_form_score double, qualifying_position double, final_hybrid_score double")
    got = {r.driver_id: r.guardrail_penalty for r in guardrails(df).collect()}
    for i, (_, _, _, penalty) in enumerate(cases):
        assert got[i] == pytest.approx(penalty)


def test_positions_and_top_k(spark):
    rows = [[80.0 + i, float(i + 1)] + [float(i)] * 13 for i in range(2)]
    ranked = number_within(score_entrants(prediction_set(spark, rows)), score_order(), "predicted_position")
    assert top_k(ranked, "predicted_position", 3).count() == 2
    assert sorted(r.predicted_position for r in ranked.collect()) == [1, 2]


def test_report_lines(spark):
    df = spark.createDataFrame(
        [(1, 1, "VER", "Max Example", "Team A", 1.0, 0.03125, 1),
         (1, 2, "ABC", None, "A very long team name indeed", None, None, 2)],
        "race_id bigint, driver_id bigint, driver string, full_name string, team string, "
        "qualifying_position double, adjusted_race_score double, predicted_position int")
    lines = {(r.section, r.position): r.line for r in report_lines(df).collect()}
    assert lines[("podium", 1)] == "🥇 P1: VER | Max Example | Team A | Score: 0.0312"
    assert lines[("top10", 1)] == (" 1. VER | Max Example              | Team A             | Q Pos:  1 "
                                   "| Score: 0.0312")
    assert lines[("full", 2)] == " 2. ABC | NA                       | A very long team name indeed | Score: NA"
    assert lines[("top10", 2)].endswith("| Q Pos: NA | Score: NA")


def test_an_attribute_that_no_circuit_has_stays_null(spark):
    calendar = spark.createDataFrame([(1, 1), (2, 9)], "race_id long, circuit_id int")
    circuits = spark.createDataFrame([(1, 5.0, 2.0, 1.0, None), (2, 7.0, 2.0, None, None)],
                                     "circuit_id int, energy_pct double, full_throttle_pct double, throttle_recovery_ratio double, recovery_index double")
    rows = {r.race_id: tuple(r)[1:] for r in track_normalisation(calendar, circuits).collect()}
    assert rows == {1: (0.0, 0.5, 0.5, None), 2: (None, 0.5, 0.5, None)}
