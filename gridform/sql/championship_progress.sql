WITH done AS (
    SELECT race_id, championship, season, row_number() OVER (PARTITION BY championship, season ORDER BY race_seq, race_id) AS k
    FROM race_calendar WHERE status = 'completed'),
r AS (SELECT DISTINCT race_id, driver_id, points FROM race_classification),
s AS (SELECT DISTINCT race_id, driver_id, points FROM sprint_classification),
seen AS (
    SELECT championship, season, driver_id, min(k) AS first
    FROM (SELECT race_id, driver_id FROM r UNION SELECT race_id, driver_id FROM s) JOIN done USING (race_id)
    GROUP BY ALL),
filled AS (
    SELECT d.*, driver_id, coalesce(r.points, 0) AS race_points, coalesce(s.points, 0) AS sprint_points
    FROM done d JOIN seen USING (championship, season) LEFT JOIN r USING (race_id, driver_id) LEFT JOIN s USING (race_id, driver_id)
    WHERE k >= first),
total AS (
    SELECT *, round(sum(race_points + sprint_points) OVER (PARTITION BY championship, season, driver_id ORDER BY k), 3) AS total_points
    FROM filled)
SELECT race_id, driver_id, race_points, sprint_points, total_points,
       max(total_points) OVER (PARTITION BY race_id) - total_points AS gap_to_leader,
       1 + (SELECT count(*) FROM total o WHERE o.race_id = t.race_id AND o.total_points > t.total_points) AS standing
FROM total t
