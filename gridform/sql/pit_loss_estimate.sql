WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY race_id, driver_id, lap_number ORDER BY received_at DESC, lap_id DESC) AS rn
        FROM lap_timings WHERE driver_id IS NOT NULL)
    WHERE rn = 1),
len AS (
    SELECT race_id, driver_id, lap_number, stint, lap_time_ms::DOUBLE / 1000 AS lap_time_s
    FROM cur WHERE lap_time_ms IS NOT NULL AND stint IS NOT NULL),
typical AS (
    SELECT race_id, driver_id, count(*) AS clean_laps, quantile_disc(lap_time_s, 0.5) AS median_lap_s
    FROM len GROUP BY race_id, driver_id),
ends AS (
    SELECT race_id, driver_id, stint, arg_max(lap_time_s, lap_number) AS in_lap_s,
           arg_min(lap_time_s, lap_number) AS out_lap_s
    FROM len GROUP BY race_id, driver_id, stint),
paired AS (
    SELECT *, lead(out_lap_s) OVER (PARTITION BY race_id, driver_id ORDER BY stint) AS next_out_lap_s
    FROM ends),
stops AS (
    SELECT p.race_id, p.driver_id, p.in_lap_s + p.next_out_lap_s - 2 * t.median_lap_s AS loss_s
    FROM paired p JOIN typical t USING (race_id, driver_id)
    WHERE p.next_out_lap_s IS NOT NULL),
losses AS (
    SELECT race_id, driver_id, count(*) AS stops, sum(loss_s) AS total_pit_loss_s, avg(loss_s) AS avg_pit_loss_s
    FROM stops GROUP BY race_id, driver_id)
SELECT t.race_id, t.driver_id, t.clean_laps, t.median_lap_s, coalesce(l.stops, 0) AS stops,
       l.total_pit_loss_s, l.avg_pit_loss_s
FROM typical t LEFT JOIN losses l USING (race_id, driver_id)
