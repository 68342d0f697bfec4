"""Properties of scaling and ranking over generated fields of entrants."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridform.operators.ranking import number_within, score_order
from gridform.operators.scoring import SCALED_INPUTS, score_entrants

value = st.one_of(st.none(), st.floats(min_value=0, max_value=200, allow_nan=False))
entrant = st.lists(value, min_size=len(SCALED_INPUTS), max_size=len(SCALED_INPUTS))
field = st.lists(entrant, min_size=1, max_size=7)
NORMS = (0.3, 0.6, 0.2, 0.9)

SCHEMA = ", ".join(["race_id bigint", "driver_id bigint", "team string"]
                   + [f"{c} double" for c in SCALED_INPUTS]
                   + ["energy_norm double", "full_throttle_norm double", "ratio_norm double",
                      "recovery_index_norm double"])


def frame(spark, fields):
    rows = [(race, i + 1, f"T{i % 3}", *e, *NORMS) for race, f in fields for i, e in enumerate(f)]
    return spark.createDataFrame(rows, SCHEMA)


def scores(df):
    ranked = number_within(score_entrants(df), score_order(), "predicted_position")
    return {(r.race_id, r.driver_id): r for r in ranked.collect()}


FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(a=field, b=field)
def test_scaled_scores_in_range_and_positions_complete(spark, a, b):
    got = scores(frame(spark, [(1, a), (2, b)]))
    for r in got.values():
        for c in ["qualifying_score", "driver_form_score", "team_strength_score", "race_management_score",
                  "reliability_score", "driver_track_fit_score"]:
            assert -1e-12 <= getattr(r, c) <= 1 + 1e-12
    for race, f in [(1, a), (2, b)]:
        assert sorted(r.predicted_position for k, r in got.items() if k[0] == race) == list(range(1, len(f) + 1))


@FAST
@given(a=field, b=field)
def test_other_fields_and_partitioning_do_not_matter(spark, a, b):
    alone = scores(frame(spark, [(1, a)]))
    together = scores(frame(spark, [(1, a), (2, b)]).repartition(3))
    for k, r in alone.items():
        s = together[k]
        assert r.predicted_position == s.predicted_position
        assert (r.adjusted_race_score is None and s.adjusted_race_score is None) or abs(
            r.adjusted_race_score - s.adjusted_race_score) < 1e-12
