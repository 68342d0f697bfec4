SELECT race_id, count(*) AS rows,
       count(*) FILTER (WHERE received_at > lap_start + to_milliseconds(coalesce(lap_time_ms, 0))
                        + INTERVAL 1 HOUR) AS late_rows,
       max(epoch_us(received_at) - epoch_us(lap_start) - coalesce(lap_time_ms, 0) * 1000) / 1e6 AS max_delay_s
FROM lap_timings GROUP BY race_id
