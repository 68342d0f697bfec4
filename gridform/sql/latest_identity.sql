WITH res AS (
    SELECT DISTINCT race_id, driver_id, driver, full_name, driver_number, team,
           CASE WHEN isfinite(TRY_CAST(trim(position) AS DOUBLE)) THEN TRY_CAST(trim(position) AS DOUBLE) END
               AS finish_position,
           status, points
    FROM race_classification)
SELECT c.championship, c.season, r.driver_id,
       arg_max(r.full_name, c.race_seq) FILTER (WHERE r.full_name IS NOT NULL) AS full_name,
       arg_max(r.driver_number, c.race_seq) FILTER (WHERE r.driver_number IS NOT NULL) AS driver_number,
       arg_max(r.team, c.race_seq) FILTER (WHERE r.team IS NOT NULL) AS team
FROM res r JOIN race_calendar c USING (race_id)
GROUP BY c.championship, c.season, r.driver_id
