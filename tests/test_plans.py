"""Physical plans: built-in expressions only, pushed filters, one shuffle per rollup."""

import inspect

import pytest

from quantlake.plans import bars, views
# Jobs in those modules that write a working store before returning.
WRITERS = {"prune_covered_daily", "refresh_bar_table", "write_bar_table", "refresh_window_for"}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    """The formatted explain text, whose scan lines list every pushed filter."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("job", [bars.ohlcv_daily, bars.ohlcv_hourly])
def test_rollup_is_one_shuffle_with_pushed_filters(spark, root, job):
    df = job(spark, root)
    assert executed_plan(df).count("Exchange hashpartitioning") == 1
    plan = formatted_plan(df)
    assert "PushedFilters: [IsNotNull(frequency_type), IsNotNull(frequency), " \
           "EqualTo(frequency_type,1), EqualTo(frequency,1)]" in plan


def test_refresh_source_rows_prune_the_scan_by_time(spark, root):
    plan = formatted_plan(bars.refresh_source_rows(spark, root))
    assert "GreaterThanOrEqual(candle_time," in plan and "LessThan(candle_time," in plan


def test_first_landings_in_order_take_one_shuffle_and_one_sort(spark, root):
    plan = executed_plan(views.dedupe_candles(spark, root))
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1 and "HashAggregate" not in plan
