-- after common/field_scores.sql
SELECT race_id, driver_id, driver_track_fit_score FROM ranked
