-- after common/field_scores.sql
SELECT race_id, driver_id, guardrail_penalty, adjusted_race_score FROM ranked
