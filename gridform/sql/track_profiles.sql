WITH tracks AS (
    SELECT c.race_id, c.circuit_id, coalesce(t.downforce, 2) AS downforce_score,
           t.energy_pct, t.full_throttle_pct, t.throttle_recovery_ratio, t.recovery_index
    FROM race_calendar c LEFT JOIN circuits t USING (circuit_id))
SELECT * FROM tracks
