"""Tests for calendars, demand metrics and demand classes against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfpulse.functions.demand import DemandThresholds
from shelfpulse.operators import demand, forecasting, inventory, restocking
from shelfpulse.operators.calendar import EMPTY_CALENDAR, Calendar, calendar_days
from shelfpulse.plans import demand as queries
from tests.support import assert_same_rows, get_physical_plan, table

START_DATE = date(2024, 1, 1)


def make_single_product_inputs(spark, quantities):
    """Build line items, products and a calendar for product 1 from its daily ``quantities``."""
    shipments = [
        (1, START_DATE + timedelta(days=offset), Decimal(qty))
        for offset, qty in enumerate(quantities)
        if qty != 0
    ]
    return (
        table(
            spark,
            "l_partkey BIGINT, l_shipdate DATE, l_quantity DECIMAL(18,2)",
            shipments,
        ),
        table(spark, "p_partkey BIGINT", [(1,)]),
        Calendar(START_DATE, START_DATE + timedelta(days=len(quantities) - 1)),
    )


@pytest.mark.parametrize(
    ("quantities", "adi", "cv2", "label"),
    [
        pytest.param([10] * 100, 1.0, 0.0, "Smooth", id="constant"),
        pytest.param([10, 10] + [0] * 98, 50.0, 4900 / 99, "Smooth", id="two sales"),
        pytest.param([7] + [0] * 49, 50.0, 50.0, "Smooth", id="on the cv2 border"),
        pytest.param(
            [3 * 10**12, "-0.01"] + [0] * 48, 50.0, 50.0, "Lumpy", id="a hair beyond it"
        ),
        pytest.param([7] + [0] * 50, 51.0, 51.0, "Lumpy", id="on the ADI border"),
        pytest.param([1] * 199 + [10**6], 1.0, 199.9200239, "Erratic", id="spike"),
        pytest.param(
            [-1] * 99 + [1], 100.0, 0.04164931279, "Intermittent", id="mostly credits"
        ),
        pytest.param([0] * 100, None, None, "Lumpy", id="never sold"),
        pytest.param([5], 1.0, None, "Lumpy", id="one day"),
        pytest.param(
            ["0.10", "0.20", "-0.30"], 1.5, None, "Lumpy", id="credits cancel exactly"
        ),
        pytest.param(
            ["9" * 16 + ".99"] + [0] * 999, 1000.0, 1000.0, "Lumpy", id="all nines"
        ),
    ],
)
def test_demand_class(spark, quantities, adi, cv2, label):
    (row,) = demand.product_demand(
        *make_single_product_inputs(spark, quantities)
    ).collect()
    assert (row.ADI, row.cv2, row.demand_class) == pytest.approx((adi, cv2, label))


def test_thresholds_are_configurable(spark):
    textbook_thresholds = DemandThresholds(smooth_adi=1.32, smooth_cv2=0.49)
    inputs = make_single_product_inputs(spark, [1, 1, 1, 30])
    assert demand.product_demand(*inputs).first().demand_class == "Smooth"
    assert (
        demand.product_demand(*inputs, textbook_thresholds).first().demand_class
        == "Erratic"
    )


def test_sparse_statistics_match_dense_series(spark, awkward):
    dense = queries.part_daily(spark, awkward).withColumn(
        "qty", F.col("qty").cast("decimal(18,2)")
    )
    mean = F.sum("qty").cast("double") / F.count("*")
    expected = dense.groupBy("partkey").agg(
        F.try_divide(F.count("*"), F.count_if(F.col("qty") > 0)),
        F.try_divide(F.var_samp("qty"), F.pow(mean, 2)),
        mean,
    )
    assert_same_rows(
        queries.product_demand(spark, awkward).drop("demand_class"), expected
    )


def test_calendar_ignores_time_of_day_and_accepts_end_date(spark):
    timestamps = [
        (datetime(2024, 2, 28, 23, 59),),
        (None,),
        (datetime(2024, 3, 1, 0, 1),),
    ]
    df = table(spark, "at TIMESTAMP_NTZ", timestamps)
    date_col = F.col("at").cast("date")
    days = [row.cal_date for row in calendar_days(df, date_col).collect()]
    assert days == [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    assert calendar_days(df, date_col, end=date(2024, 2, 29)).count() == 2
    assert calendar_days(df, date_col, end=date(2024, 2, 1)).count() == 0
    assert Calendar.spanning(df, date_col, end=date(2024, 2, 1)).days == 0


@pytest.mark.parametrize(
    ("first", "last", "weeks", "months", "whole_months"),
    [
        (date(2024, 1, 1), date(2024, 2, 29), 9, 2, 2),
        (date(2024, 1, 7), date(2024, 3, 30), 13, 3, 1),
        (date(2024, 1, 2), date(2024, 1, 30), 5, 1, 0),
        (date(2024, 1, 2), date(2024, 1, 1), 0, 0, 0),
    ],
)
def test_calendar_periods(first, last, weeks, months, whole_months):
    calendar = Calendar(first, last)
    assert calendar.weeks == weeks
    assert (len(calendar.months), len(calendar.whole_months)) == (months, whole_months)


def test_sentinel_dates_only_extend_calendar(spark):
    shipments = [(1, day, Decimal(3)) for day in (date.min, START_DATE, date.max)]
    lines = table(
        spark, "l_partkey BIGINT, l_shipdate DATE, l_quantity DECIMAL(18,2)", shipments
    )
    calendar = Calendar.spanning(lines, F.col("l_shipdate"))
    result = demand.compute_demand_statistics(
        lines, table(spark, "p_partkey BIGINT", [(1,)]), calendar
    )
    days = date.max.toordinal()
    assert_same_rows(
        result, [(1, days, 3, (days / 3 - 1) * days / (days - 1), 9 / days)]
    )


@pytest.mark.parametrize(
    ("monthly", "expected"),
    [
        pytest.param((4, 4, 4), (0.1, 0.0, 4.0), id="constant"),
        pytest.param((0, 0, 0), (0.1, 0.0, 0.0), id="never sold"),
        pytest.param((0, 10, 10), (0.9, 50.5**0.5, 9.9), id="a step"),
        pytest.param((0, 10, 5), (0.5, 50**0.5, 5.0), id="half a step"),
    ],
)
def test_exponential_smoothing_selects_best_alpha(spark, monthly, expected):
    quantities = [qty for total in monthly for qty in [total] + [0] * 30]
    result = forecasting.tune_exponential_smoothing(
        *make_single_product_inputs(spark, quantities)
    )
    assert_same_rows(result, [(1, *expected)])


def test_croston_smooths_size_and_interval(spark):
    result = forecasting.forecast_croston(
        *make_single_product_inputs(spark, [0, 10, -3, 0, 0, 20])
    )
    assert_same_rows(result, [(1, 11.0, 2.2, 5.0, 4.75)])


def test_lead_time_demand_includes_windows_without_shipments(spark):
    # The rolling two-day totals are 0, 4, 4, -1, -1 and 0.
    inputs = make_single_product_inputs(spark, [0, 0, 4, 0, -1, 0, 0])
    result = inventory.compute_lead_time_demand(
        *inputs, lead_days=2, service_percent=60
    )
    assert_same_rows(result, [(1, 1.0, 4.0, 0.0, 2)])


def test_trim_spikes_removes_outliers_masked_by_larger_ones(spark):
    spikes = [10**power for power in range(2, 9)]
    result = inventory.trim_spikes(
        *make_single_product_inputs(spark, [2] * 30 + spikes)
    )
    assert_same_rows(result, [(1, 7, 7, float(sum(spikes)), 30, 2.0)])


def test_scan_prunes_columns_and_pushes_down_date_filter(spark, awkward):
    (scan,) = [
        line
        for line in get_physical_plan(
            queries.product_demand(spark, awkward)
        ).splitlines()
        if "FileScan" in line and "src_lineitem" in line
    ]
    assert "GreaterThanOrEqual(l_shipdate,1992-01-02)" in scan
    assert scan.endswith(
        "struct<l_partkey:bigint,l_quantity:decimal(18,2),l_shipdate:date>"
    )


def test_revenue_is_ranked_with_empty_calendar(spark):
    lines, products, _ = make_single_product_inputs(spark, [2, 3])
    priced_lines = lines.withColumns(
        {"l_extendedprice": F.lit(10), "l_discount": F.lit(0.5)}
    )
    tiers = inventory.assign_revenue_tiers(priced_lines, products, EMPTY_CALENDAR)
    assert_same_rows(tiers, [(1, 10.0, 1, 0.0, "A", "Lumpy")])


def test_restocks_fill_demand_only_after_lead_time(spark):
    # Day 0 (Monday): 5 units of demand go unmet and 5 are ordered, arriving on day 2. They fill
    # 3 units on day 3 and 2 of the 4 on day 7 (the next Monday), when the trailing week's demand
    # of 7 is ordered. That order arrives on day 9.
    inputs = make_single_product_inputs(spark, [5, 0, 0, 3, -1, 0, 0, 4, 0, 0])
    result = restocking.backtest_restocking(*inputs, lead_days=2, cover_days=7)
    assert_same_rows(result, [(1, 12.0, 7.0, 5 / 12, 2, 2, (5 + 4 * 2 + 7) / 10, 7.0)])
