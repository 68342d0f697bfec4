"""Key columns of each query's result, used to line up rows in comparisons."""

KEYS = {
    "clean_laps_lenient": ["race_id", "driver_id", "lap_number"],
    "clean_laps_strict": ["race_id", "driver_id", "lap_number"],
    "finish_position_cast": ["position"],
    "qualifying_chosen_time": ["race_id", "driver_id"],
    "grid_order": ["race_id", "driver_id"],
    "qualifying_top_ten": ["race_id", "driver_id"],
    "tolerant_history_load": ["target_race_id", "race_id"],
    "track_profiles": ["race_id"],
    "track_normalisation": ["race_id"],
    "lap_coverage_by_race": ["race_id"],
    "driver_race_lap_stats": ["race_id", "driver_id"],
    "stint_head_tail": ["race_id", "driver_id", "stint"],
    "tyre_degradation": ["race_id", "driver_id"],
    "stint_pace": ["race_id", "driver_id"],
    "driver_race_features_lenient": ["race_id", "driver_id"],
    "driver_race_features_strict": ["race_id", "driver_id"],
    "races_per_driver": ["championship", "season", "driver_id"],
    "drivers_in_two_teams": ["championship", "season", "driver_id"],
    "entrants_without_history": ["race_id", "driver_id"],
    "driver_form": ["race_id", "driver_id"],
    "driver_form_with_results": ["race_id", "driver_id"],
    "latest_identity": ["championship", "season", "driver_id"],
    "current_team_lookup": ["race_id", "history_race_id", "driver_id"],
    "team_form_current": ["race_id", "team"],
    "team_strength": ["race_id", "team"],
    "entrant_form_join": ["race_id", "driver_id"],
    "identity_backfill": ["race_id", "driver_id"],
    "entrant_team_join": ["race_id", "driver_id"],
    "results_join_features": ["race_id", "driver_id"],
    "lap_feed_ingest": ["race_id", "driver_id", "lap_number"],
    "lap_feed_stream_upsert": ["race_id", "driver_id", "lap_number"],
    "lap_feed_restart": ["race_id", "driver_id", "lap_number"],
    "classification_ingest": ["race_id", "driver_id"],
    "qualifying_ingest": ["race_id", "driver_id"],
    "roster_merge": ["driver_id"],
    "history_feature_build": ["race_id", "driver_id"],
    "score_ranking_all_targets": ["race_id", "driver_id"],
    "model_ranking_all_targets": ["race_id", "driver_id"],
    "field_thresholds": ["race_id"],
    "guardrail_penalty": ["race_id", "driver_id"],
    "score_order_positions": ["race_id", "driver_id"],
    "podium_prediction": ["race_id", "predicted_position"],
    "prediction_set_model": ["race_id", "driver_id"],
    "training_set": ["race_id", "driver_id"],
    "median_imputation": ["race_id", "driver_id"],
    "pace_model_fit": ["race_id", "driver_id"],
    "pace_prediction": ["race_id", "driver_id"],
    "prediction_set_score": ["race_id", "driver_id"],
    "minmax_scale_inputs": ["race_id", "driver_id"],
    "qualifying_score": ["race_id", "driver_id"],
    "driver_form_score": ["race_id", "driver_id"],
    "team_strength_score": ["race_id", "driver_id"],
    "race_management_score": ["race_id", "driver_id"],
    "reliability_score": ["race_id", "driver_id"],
    "driver_track_fit_score": ["race_id", "driver_id"],
    "track_demand_impacts": ["race_id", "driver_id"],
    "track_adjusted_score": ["race_id", "driver_id"],
    "final_hybrid_score": ["race_id", "driver_id"],
    "ranking_report": ["race_id", "section", "position"],
    "live_running_order": ["race_id", "driver_id"],
    "live_pace_windows": ["race_id", "driver_id", "window_start"],
    "late_lap_report": ["race_id"],
    "approx_lap_time_quantiles": ["circuit_id"],
    "approx_distinct_drivers_per_team": ["team"],
    "prediction_backtest": ["race_id"],
    "model_backtest": ["race_id"],
    "season_form_trajectory": ["race_id", "driver_id"],
    "schema_tolerant_read": [],
    "score_ranking_reliability_forward": ["race_id", "driver_id"],
    "model_ranking_no_label_feature": ["race_id", "driver_id"],
    "pace_ranking": ["race_id", "driver_id"],
    "stint_compound_pace": ["race_id", "compound"],
    "team_mate_gap": ["race_id", "team"],
    "grid_to_finish_gain": ["race_id", "driver_id"],
    "pit_loss_estimate": ["race_id", "driver_id"],
    "theoretical_best_lap": ["race_id", "driver_id"],
    "season_standings": ["championship", "season", "driver_id"],
    "team_standings": ["championship", "season", "team"],
    "qualifying_gap_to_fastest": ["race_id", "driver_id"],
    "lap_positions": ["race_id", "lap_number", "driver_id"],
    "lap_context_build": ["race_id", "driver_id", "lap_number"],
    "championship_progress": ["race_id", "driver_id"],
    "circuit_record_form": ["race_id", "driver_id"],
    "roster_history": ["driver_id", "valid_from"],
    "target_readiness": ["race_id"],
    "timing_data_audit": ["race_id", "rule"],
    "pit_stop_performance": ["championship", "season", "team"],
    "live_lap_positions": ["race_id", "lap_number", "driver_id"],
}
