WITH rng AS (
    SELECT min(energy_pct) AS e0, max(energy_pct) AS e1, min(full_throttle_pct) AS f0,
           max(full_throttle_pct) AS f1, min(throttle_recovery_ratio) AS r0,
           max(throttle_recovery_ratio) AS r1, min(recovery_index) AS i0, max(recovery_index) AS i1
    FROM circuits),
norms AS (
    SELECT c.race_id,
           CASE WHEN e1 = e0 THEN 0.5 ELSE (t.energy_pct - e0) / (e1 - e0) END AS energy_norm,
           CASE WHEN f1 = f0 THEN 0.5 ELSE (t.full_throttle_pct - f0) / (f1 - f0) END AS full_throttle_norm,
           CASE WHEN r1 = r0 THEN 0.5 ELSE (t.throttle_recovery_ratio - r0) / (r1 - r0) END AS ratio_norm,
           CASE WHEN i1 = i0 THEN 0.5 ELSE (t.recovery_index - i0) / (i1 - i0) END AS recovery_index_norm
    FROM race_calendar c LEFT JOIN circuits t USING (circuit_id) CROSS JOIN rng)
SELECT * FROM norms
