WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY race_id, driver_id, lap_number ORDER BY received_at DESC, lap_id DESC) AS rn
        FROM lap_timings WHERE driver_id IS NOT NULL)
    WHERE rn = 1),
len AS (
    SELECT race_id, driver_id, stint, lap_time_ms::DOUBLE / 1000 AS lap_time_s,
           CASE WHEN upper(trim(compound)) IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')
                THEN upper(trim(compound)) ELSE 'UNKNOWN' END AS compound
    FROM cur WHERE lap_time_ms IS NOT NULL AND stint IS NOT NULL),
votes AS (
    SELECT race_id, driver_id, stint, compound, count(*) AS n FROM len GROUP BY ALL),
pick AS (
    SELECT race_id, driver_id, stint, compound FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, stint ORDER BY n DESC, compound DESC) AS rn
        FROM votes)
    WHERE rn = 1),
stints AS (
    SELECT race_id, driver_id, stint, count(*) AS n_laps, avg(lap_time_s) AS stint_mean_s
    FROM len GROUP BY ALL)
SELECT s.race_id, p.compound, count(*) AS stints, count(DISTINCT s.driver_id) AS drivers,
       sum(s.n_laps)::BIGINT AS laps, avg(s.stint_mean_s) AS avg_stint_pace_s,
       min(s.stint_mean_s) AS best_stint_pace_s
FROM stints s JOIN pick p USING (race_id, driver_id, stint)
WHERE s.n_laps >= 3
GROUP BY s.race_id, p.compound
