-- after common/field_scores.sql
SELECT race_id, driver_id, final_hybrid_score FROM ranked
