WITH res AS (
    SELECT DISTINCT r.race_id, r.driver_id, r.team, r.points, c.championship, c.season, c.race_seq,
           CASE WHEN isfinite(TRY_CAST(trim(r.position) AS DOUBLE)) THEN TRY_CAST(trim(r.position) AS DOUBLE) END
               AS finish_position
    FROM race_classification r JOIN race_calendar c ON c.race_id = r.race_id AND c.status = 'completed'),
totals AS (
    SELECT championship, season, driver_id, sum(points) AS points,
           count(*) FILTER (WHERE finish_position = 1) AS wins,
           count(*) FILTER (WHERE finish_position <= 3) AS podiums,
           count(*) AS races, min(finish_position) AS best_finish,
           arg_max(team, race_seq) FILTER (WHERE team IS NOT NULL) AS team
    FROM res GROUP BY championship, season, driver_id)
SELECT championship, season, driver_id, team, points, wins, podiums, races, best_finish,
       row_number() OVER (PARTITION BY championship, season
                          ORDER BY points DESC, wins DESC, podiums DESC, best_finish ASC NULLS LAST, driver_id)::INT
           AS standing
FROM totals
