-- after common/field_scores.sql
SELECT race_id, driver_id, driver_form_score FROM ranked
