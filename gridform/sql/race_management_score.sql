-- after common/field_scores.sql
SELECT race_id, driver_id, consistency_score, race_management_score FROM ranked
