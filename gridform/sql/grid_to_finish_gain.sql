WITH res AS (
    SELECT DISTINCT race_id, driver_id, driver, team, grid,
           CASE WHEN isfinite(TRY_CAST(trim(position) AS DOUBLE)) THEN TRY_CAST(trim(position) AS DOUBLE) END
               AS finish_position
    FROM race_classification),
gains AS (
    SELECT r.race_id, c.championship, c.season, r.driver_id, r.driver, r.team, r.grid, r.finish_position,
           r.grid - r.finish_position AS positions_gained
    FROM res r JOIN race_calendar c ON c.race_id = r.race_id AND c.status = 'completed'),
season AS (
    SELECT championship, season, driver_id, avg(positions_gained) AS season_avg_gained,
           count(positions_gained) AS season_races_compared
    FROM gains GROUP BY championship, season, driver_id)
SELECT g.race_id, g.championship, g.season, g.driver_id, g.driver, g.team, g.grid, g.finish_position,
       g.positions_gained, s.season_avg_gained, s.season_races_compared
FROM gains g JOIN season s USING (championship, season, driver_id)
