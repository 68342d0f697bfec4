WITH res AS (
    SELECT DISTINCT r.race_id, r.driver_id, r.team, r.points, c.championship, c.season,
           CASE WHEN isfinite(TRY_CAST(trim(r.position) AS DOUBLE)) THEN TRY_CAST(trim(r.position) AS DOUBLE) END
               AS finish_position
    FROM race_classification r JOIN race_calendar c ON c.race_id = r.race_id AND c.status = 'completed'),
totals AS (
    SELECT championship, season, team, sum(points) AS points,
           count(*) FILTER (WHERE finish_position = 1) AS wins,
           count(*) FILTER (WHERE finish_position <= 3) AS podiums,
           count(*) AS entries, count(DISTINCT driver_id) AS drivers, min(finish_position) AS best_finish
    FROM res WHERE team IS NOT NULL GROUP BY championship, season, team)
SELECT championship, season, team, points, wins, podiums, entries, drivers, best_finish,
       row_number() OVER (PARTITION BY championship, season
                          ORDER BY points DESC, wins DESC, podiums DESC, best_finish ASC NULLS LAST, team)::INT
           AS standing
FROM totals
