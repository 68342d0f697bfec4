-- after common/field_scores.sql
SELECT race_id, driver_id, reliability_score FROM ranked
