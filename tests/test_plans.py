"""Physical plan shape: one shuffle for the metrics, top-k for reports, no Python in any job."""

import pytest

from barmart.operators import metrics, reports
from barmart.plans import jobs
from tests.fixtures import F1, instruments, staged


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_mart_adds_one_exchange_and_one_sort(spark):
    text = plan(metrics.market_metrics(staged(spark, F1 * 3)))
    assert text.count("Exchange hashpartitioning(instrument_id") == 1
    assert text.count("Window ") >= 1


def test_reports_use_take_ordered(spark):
    m = metrics.market_metrics(staged(spark, F1))
    text = plan(reports.best_returns(m, instruments(spark, [(1, "AAA")])))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("name", ["market_metrics", "best_returns", "missing_dates", "stage_bars",
                                  "load_report", "combine_batches", "resolve_raw_sources", "ma_crossover"])
def test_jobs_stay_in_the_jvm(spark, data_dir, name):
    df = getattr(jobs, f"{name}_job")(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.market_metrics_job(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<instrument_id:bigint,trade_date:date,close:double,volume:bigint>" in text


def test_merges_aggregate_on_the_map_side_before_one_shuffle(spark, data_dir):
    from barmart.operators import ingest
    from barmart.sources import read_table

    d = f"{data_dir}/sf0.001"
    merged = ingest.load_into_raw(read_table(spark, d, "raw_bars"), read_table(spark, d, "candles"),
                                  read_table(spark, d, "load_runs"))
    text = plan(merged)
    assert "partial_max" in text
    assert text.count("Exchange hashpartitioning") == 1
