"""Every job with reference SQL returns the same rows as DuckDB on the same tables.

Runs at sf0.01 and on the small copy of the tables with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

import oracle
from moodlens.plans import days, evaluation, ingest, regimes, segments, strategies, traders

JOBS = [
    (ingest.load_sentiment_index, ingest.LOAD_SENTIMENT_INDEX_SQL),
    (ingest.load_trade_history, ingest.LOAD_TRADE_HISTORY_SQL),
    (ingest.quarantined_fills, ingest.QUARANTINED_FILLS_SQL),
    (ingest.fill_quality_report, ingest.FILL_QUALITY_REPORT_SQL),
    (ingest.sentiment_band_audit, ingest.SENTIMENT_BAND_AUDIT_SQL),
    (ingest.regime_distribution, ingest.REGIME_DISTRIBUTION_SQL),
    (ingest.side_distribution, ingest.SIDE_DISTRIBUTION_SQL),
    (days.daily_trade_metrics, days.DAILY_TRADE_METRICS_SQL),
    (days.sentiment_day_features, days.SENTIMENT_DAY_FEATURES_SQL),
    (days.enriched_trades, days.ENRICHED_TRADES_SQL),
    (days.account_profiles, days.ACCOUNT_PROFILES_SQL),
    (days.account_day_features, days.ACCOUNT_DAY_FEATURES_SQL),
    (days.account_regime_performance, days.ACCOUNT_REGIME_PERFORMANCE_SQL),
    (days.dataset_overview, days.DATASET_OVERVIEW_SQL),
    (days.day_feature_matrix, days.DAY_FEATURE_MATRIX_SQL),
    (days.latest_days_preview, days.LATEST_DAYS_PREVIEW_SQL),
    (days.sentiment_pnl_series, days.SENTIMENT_PNL_SERIES_SQL),
    (days.extreme_regime_days, days.EXTREME_REGIME_DAYS_SQL),
    (regimes.regime_pnl_summary, regimes.REGIME_PNL_SUMMARY_SQL),
    (regimes.win_rate_by_regime, regimes.WIN_RATE_BY_REGIME_SQL),
    (regimes.activity_by_regime, regimes.ACTIVITY_BY_REGIME_SQL),
    (regimes.buy_pressure_by_regime, regimes.BUY_PRESSURE_BY_REGIME_SQL),
    (regimes.overall_win_rate, regimes.OVERALL_WIN_RATE_SQL),
    (regimes.market_mood, regimes.MARKET_MOOD_SQL),
    (regimes.regime_extremes, regimes.REGIME_EXTREMES_SQL),
    (regimes.recommended_regime, regimes.RECOMMENDED_REGIME_SQL),
    (regimes.report_insights, regimes.REPORT_INSIGHTS_SQL),
    (regimes.regime_pnl_box_stats, regimes.REGIME_PNL_BOX_STATS_SQL),
    (regimes.regime_volume_box_stats, regimes.REGIME_VOLUME_BOX_STATS_SQL),
    (regimes.regime_volume_density, regimes.REGIME_VOLUME_DENSITY_SQL),
    (regimes.feature_correlation_matrix, regimes.FEATURE_CORRELATION_MATRIX_SQL),
    (regimes.sentiment_correlations, regimes.SENTIMENT_CORRELATIONS_SQL),
    (regimes.pnl_trend_by_regime, regimes.PNL_TREND_BY_REGIME_SQL),
    (regimes.fear_greed_ttest, regimes.FEAR_GREED_TTEST_SQL),
    (regimes.instrument_regime_performance, regimes.INSTRUMENT_REGIME_PERFORMANCE_SQL),
    (strategies.strategy_signals, strategies.STRATEGY_SIGNALS_SQL),
    (strategies.strategy_equity_curve, strategies.STRATEGY_EQUITY_CURVE_SQL),
    (strategies.strategy_trade_ledger, strategies.STRATEGY_TRADE_LEDGER_SQL),
    (strategies.strategy_backtest_summary, strategies.STRATEGY_BACKTEST_SUMMARY_SQL),
    (strategies.account_strategy_backtest, strategies.ACCOUNT_STRATEGY_BACKTEST_SQL),
    (evaluation.baseline_predictions, evaluation.BASELINE_PREDICTIONS_SQL),
    (evaluation.confusion_matrices, evaluation.CONFUSION_MATRICES_SQL),
    (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.baseline_leaderboard, evaluation.BASELINE_LEADERBOARD_SQL),
    (evaluation.best_model_per_metric, evaluation.BEST_MODEL_PER_METRIC_SQL),
    (evaluation.day_sequences, evaluation.DAY_SEQUENCES_SQL),
    (evaluation.stratified_day_split, evaluation.STRATIFIED_DAY_SPLIT_SQL),
    (evaluation.split_class_balance, evaluation.SPLIT_CLASS_BALANCE_SQL),
    (days.account_day_sequences, days.ACCOUNT_DAY_SEQUENCES_SQL),
    (segments.standardized_account_features, segments.STANDARDIZED_ACCOUNT_FEATURES_SQL),
    (evaluation.sequence_split, evaluation.SEQUENCE_SPLIT_SQL),
    (traders.trading_cost_by_regime, traders.TRADING_COST_BY_REGIME_SQL),
    (traders.trader_skill_persistence, traders.TRADER_SKILL_PERSISTENCE_SQL),
    (traders.trader_regime_contrasts, traders.TRADER_REGIME_CONTRASTS_SQL),
    (traders.trader_retention_by_start_regime, traders.TRADER_RETENTION_BY_START_REGIME_SQL),
    (traders.sentiment_jump_response, traders.SENTIMENT_JUMP_RESPONSE_SQL),
    (traders.round_trip_returns_by_regime, traders.ROUND_TRIP_RETURNS_BY_REGIME_SQL),
    (traders.trader_equity_curve, traders.TRADER_EQUITY_CURVE_SQL),
    (evaluation.scenario_regime_flags, evaluation.SCENARIO_REGIME_FLAGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    actual = job(spark, data_dir).toPandas()
    expected = oracle.run_sql(data_dir, sql)
    cols = list(expected.columns)
    assert set(cols) <= set(actual.columns)
    oracle.assert_same_rows(actual[cols], expected, cols)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_sql_checked_jobs_run_without_python(spark, data_root, job, sql):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan[:2000]
