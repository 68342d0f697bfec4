-- after common/field_scores.sql
SELECT race_id, driver_id, team_pace_score, team_strength_score FROM ranked
