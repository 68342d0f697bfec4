SELECT race_id, driver_id, lap_number, lap_time_ms, stint, sector1_ms, sector2_ms, sector3_ms, compound,
       tyre_life FROM lap_timings
