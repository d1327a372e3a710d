"""Report jobs: the one-row header and the run-stamped export of the report tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moodlens.operators.classify import MODEL_NAMES
from moodlens.operators.evaluation import leaderboard
from moodlens.operators.regimes import insights, recommended_regime
from moodlens.operators.report import executive_summary as summary_op
from moodlens.operators.report import export_tables
from moodlens.plans import inputs
from moodlens.plans.inputs import DAYS_SQL_PREFIX, with_ctes
from moodlens.plans.modeling import fitted_models
from moodlens.session import checkpoint_root


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run time, analysis period, trading days and overall win rate."""
    return summary_op(inputs.days(spark, data_dir))


def analytics_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report tables under a run-stamped folder; one manifest row per table."""
    run_time = datetime.now()
    days = inputs.days(spark, data_dir).checkpoint()
    board = leaderboard(fitted_models(spark, data_dir, MODEL_NAMES, days).predictions(MODEL_NAMES), digits=3)
    tables = {
        "executive_summary": summary_op(days, run_time),
        "insights": insights(days),
        "recommended_regime": recommended_regime(days),
        "model_leaderboard": board,
    }
    root = f"{checkpoint_root(spark).rstrip('/')}/moodlens/reports"
    return export_tables(spark, tables, root, run_time)


# generated_at is the run time and is left out of the comparison.
EXECUTIVE_SUMMARY_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    select="""
SELECT min(date) AS period_start, max(date) AS period_end, CAST(count(*) AS BIGINT) AS trading_days,
       round_even(avg(profitable_day) * 100 * 10, 0) / 10 AS win_rate
FROM days""",
)
