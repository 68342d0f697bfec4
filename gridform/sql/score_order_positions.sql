-- after common/field_scores.sql
SELECT race_id, driver_id, driver, full_name, team, qualifying_position, adjusted_race_score,
       predicted_position::INT AS predicted_position FROM ranked
