WITH cur AS (
    SELECT race_id, driver_id, lap_time_ms, stint FROM lap_timings WHERE driver_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap_number ORDER BY received_at DESC, lap_id DESC) = 1),
driven AS (SELECT DISTINCT race_id, driver_id FROM cur WHERE lap_time_ms IS NOT NULL AND stint IS NOT NULL),
hist AS (
    SELECT t.race_id, d.driver_id, h.race_id AS h_race FROM race_calendar t
    JOIN race_calendar h ON h.championship = t.championship AND h.season = t.season AND h.race_seq < t.race_seq AND h.status = 'completed'
    JOIN driven d ON d.race_id = h.race_id WHERE t.status = 'scheduled'),
ent AS (SELECT DISTINCT race_id, driver_id FROM qualifying_results WHERE coalesce(q3_ms, q2_ms, q1_ms) IS NOT NULL),
n AS (
    SELECT t.race_id, t.circuit_id, (SELECT count(*) FROM ent e WHERE e.race_id = t.race_id) AS entrants,
           (SELECT count(DISTINCT h_race) FROM hist h WHERE h.race_id = t.race_id) AS usable_history,
           (SELECT count(*) FROM ent e WHERE e.race_id = t.race_id
            AND NOT EXISTS (SELECT 1 FROM hist h WHERE h.race_id = t.race_id AND h.driver_id = e.driver_id)) AS newcomers
    FROM race_calendar t WHERE status = 'scheduled')
SELECT race_id, entrants, usable_history, newcomers, circuit_id IN (SELECT circuit_id FROM circuits) AS circuit_known,
       entrants > 0 AND usable_history > 0 AS ready
FROM n
