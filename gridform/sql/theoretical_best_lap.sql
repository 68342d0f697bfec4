WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY race_id, driver_id, lap_number ORDER BY received_at DESC, lap_id DESC) AS rn
        FROM lap_timings WHERE driver_id IS NOT NULL)
    WHERE rn = 1),
best AS (
    SELECT race_id, driver_id, min(lap_time_ms)::DOUBLE / 1000 AS best_lap_s,
           min(sector1_ms)::DOUBLE / 1000 AS best_sector1_s, min(sector2_ms)::DOUBLE / 1000 AS best_sector2_s,
           min(sector3_ms)::DOUBLE / 1000 AS best_sector3_s
    FROM cur WHERE lap_time_ms IS NOT NULL AND stint IS NOT NULL
    GROUP BY race_id, driver_id)
SELECT *, best_sector1_s + best_sector2_s + best_sector3_s AS theoretical_best_s,
       best_lap_s - (best_sector1_s + best_sector2_s + best_sector3_s) AS gap_to_theoretical_s
FROM best
