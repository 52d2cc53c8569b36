"""Registry of jobs that the CLI can run by name."""

from __future__ import annotations

from ridecast.plans import (
    demand,
    features,
    ingest,
    learners,
    linear,
    low_days,
    network_backtests,
    outlook,
    panel,
    quality,
    runs,
    stored_models,
    training_data,
    weather,
)

JOBS = {
    job.__name__: job
    for job in (
        runs.forecast_run,
        runs.forecast_run_from_files,
        runs.forecast_run_archive,
        runs.configured_backtest,
        stored_models.score_stored_models,
        stored_models.refresh_models,
        network_backtests.backtest_grid,
        network_backtests.best_model_per_station,
        network_backtests.backtest_resume,
        features.date_features,
        features.flag_home_matches,
        features.feature_table,
        features.feature_table_all_teams,
        features.feature_table_from_files,
        features.feature_table_api_weather,
        features.feature_table_refresh,
        features.filter_stations,
        ingest.scan_transport,
        ingest.transport_file_audit,
        ingest.duplicate_exports,
        ingest.parse_dates,
        ingest.scan_weather,
        ingest.scan_calendars,
        ingest.scan_workbooks,
        weather.ingest_weather_json,
        weather.date_windows,
        weather.weather_upsert,
        weather.weather_fetch_coverage,
        weather.weather_refetch_windows,
        panel.normalize_stations,
        panel.daily_passages,
        panel.product_pivot,
        panel.hourly_to_daily,
        panel.panel_upsert,
        low_days.iqr_fences,
        low_days.low_outlier_dates,
        low_days.drop_outlier_dates,
        low_days.station_outlier_dates,
        low_days.training_only_fences,
        low_days.outlier_fixpoint,
        quality.validate_inputs,
        quality.row_accounting,
        quality.station_coverage,
        quality.approx_input_profile,
        quality.approx_count_quantiles,
        quality.feed_lateness,
        training_data.holdout_split,
        training_data.cv_folds,
        training_data.one_hot,
        training_data.unseen_levels,
        training_data.feature_drift,
        training_data.standardize,
        training_data.assemble_features,
        training_data.assemble_tree_features,
        linear.fit_linear,
        linear.score_holdout,
        linear.regression_metrics,
        linear.forecast_vs_actual,
        linear.network_forecast,
        linear.error_by_day_type,
        linear.cross_validate_linear,
        linear.rolling_backtest,
        linear.forecast_intervals,
        linear.factor_ablation,
        linear.explain_forecast,
        outlook.forecast_next_days,
        learners.fit_decision_tree,
        learners.fit_random_forest,
        learners.fit_gradient_boosting,
        learners.fit_boosted_deep,
        learners.fit_boosted_leaf_limited,
        learners.fit_kernel_svr,
        learners.fit_mlp,
        learners.predict_knn,
        learners.approx_knn,
        learners.tune_models,
        learners.boosting_curve,
        learners.fit_pooled_linear,
        learners.fit_pooled_boosting,
        learners.temperature_backtest,
        learners.weekday_baseline,
        demand.event_uplift,
        demand.weather_sensitivity,
    )
}
