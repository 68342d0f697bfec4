-- after common/field_scores.sql
SELECT race_id, driver_id, energy_demand_impact, throttle_demand_impact, recovery_demand_impact, balance_demand_impact FROM ranked
