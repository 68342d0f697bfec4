-- after common/field_scores.sql
SELECT race_id, driver_id, qualifying_score FROM ranked
