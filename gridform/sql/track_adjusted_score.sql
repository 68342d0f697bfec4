-- after common/field_scores.sql
SELECT race_id, driver_id, track_adjusted_score FROM ranked
