WITH res AS (
    SELECT DISTINCT race_id, driver_id, driver, full_name, driver_number, team,
           CASE WHEN isfinite(TRY_CAST(trim(position) AS DOUBLE)) THEN TRY_CAST(trim(position) AS DOUBLE) END
               AS finish_position,
           status, points
    FROM race_classification), firsts AS (
    SELECT c.championship, c.season, r.driver_id, r.team, min(c.race_seq) AS first_seq
    FROM res r JOIN race_calendar c USING (race_id)
    WHERE r.team IS NOT NULL
    GROUP BY c.championship, c.season, r.driver_id, r.team)
SELECT championship, season, driver_id, list(team ORDER BY first_seq, team) AS teams, count(*) AS n_teams
FROM firsts GROUP BY championship, season, driver_id HAVING count(*) >= 2
