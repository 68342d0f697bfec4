WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY race_id, driver_id, lap_number ORDER BY received_at DESC, lap_id DESC) AS rn
        FROM lap_timings WHERE driver_id IS NOT NULL)
    WHERE rn = 1),
stats AS (
    SELECT race_id, driver_id, avg(lap_time_ms::DOUBLE / 1000) AS avg_lap_s
    FROM cur WHERE lap_time_ms IS NOT NULL AND stint IS NOT NULL
    GROUP BY race_id, driver_id),
res AS (SELECT DISTINCT race_id, driver_id, team FROM race_classification),
f AS (
    SELECT s.race_id, s.driver_id, s.avg_lap_s, r.team
    FROM stats s LEFT JOIN res r USING (race_id, driver_id)
    WHERE r.team IS NOT NULL),
agg AS (
    SELECT race_id, team, count(*) AS drivers, min(avg_lap_s) AS fastest_avg_lap_s,
           max(avg_lap_s) AS slowest_avg_lap_s
    FROM f GROUP BY race_id, team),
fast AS (
    SELECT race_id, team, driver_id AS fastest_driver_id FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id, team ORDER BY avg_lap_s, driver_id) AS rn FROM f)
    WHERE rn = 1)
SELECT a.race_id, a.team, a.drivers, fast.fastest_driver_id, a.fastest_avg_lap_s, a.slowest_avg_lap_s,
       CASE WHEN a.drivers >= 2 THEN a.slowest_avg_lap_s - a.fastest_avg_lap_s END AS gap_s
FROM agg a JOIN fast USING (race_id, team)
