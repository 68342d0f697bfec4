WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY race_id, driver_id, lap_number ORDER BY received_at DESC, lap_id DESC) AS rn
        FROM lap_timings WHERE driver_id IS NOT NULL)
    WHERE rn = 1),
len AS (
    SELECT race_id, driver_id, lap_number, stint, lap_time_ms::DOUBLE / 1000 AS lap_time_s,
           sector1_ms::DOUBLE / 1000 AS sector1_s, sector2_ms::DOUBLE / 1000 AS sector2_s,
           sector3_ms::DOUBLE / 1000 AS sector3_s, lap_start
    FROM cur WHERE lap_time_ms IS NOT NULL AND stint IS NOT NULL), tg AS (SELECT race_id AS target, championship, season, race_seq AS tseq FROM race_calendar
           WHERE status = 'scheduled'),
req AS (
    SELECT tg.target AS target_race_id, c.race_id, c.race_seq,
           c.status = 'completed' AND c.race_id IN (SELECT race_id FROM len) AS used
    FROM tg JOIN race_calendar c USING (championship, season)
    WHERE c.race_seq < tg.tseq)
SELECT target_race_id, race_id, race_seq, used,
       NOT bool_or(used) OVER (PARTITION BY target_race_id) AS all_skipped
FROM req
