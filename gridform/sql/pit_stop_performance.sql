WITH v AS (SELECT DISTINCT * FROM pit_visits),
r AS (SELECT DISTINCT race_id, driver_id, team FROM race_classification WHERE team IS NOT NULL)
SELECT championship, season, team, count(*) AS visits, median(epoch_us(pit_out_at) - epoch_us(pit_in_at)) / 1e6 AS median_lane_s,
       min(epoch_us(pit_out_at) - epoch_us(pit_in_at)) / 1e6 AS best_lane_s, median(stationary_ms) / 1000 AS median_stationary_s
FROM v JOIN race_calendar c USING (race_id) JOIN r USING (race_id, driver_id) WHERE c.status = 'completed' GROUP BY ALL
