-- after common/field_scores.sql
SELECT race_id, predicted_position::INT AS predicted_position, driver_id, driver, full_name, team,
       adjusted_race_score FROM ranked WHERE predicted_position <= 3
