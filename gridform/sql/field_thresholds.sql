-- after common/field_scores.sql
SELECT * FROM thr
