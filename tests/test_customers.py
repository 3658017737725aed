"""Tests for customer cadence and lifetime value against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from shelfpulse.operators import customer_views, customers
from shelfpulse.plans import customers as queries
from tests.support import assert_same_rows, get_physical_plan, table

ORDERS_SCHEMA = "o_orderkey BIGINT, o_custkey BIGINT, o_orderdate DATE"
LINES_SCHEMA = (
    "l_orderkey BIGINT, l_extendedprice DECIMAL(18,2), l_discount DECIMAL(18,2)"
)


def day(offset):
    return None if offset is None else date(2024, 1, 1) + timedelta(days=offset)


def shop(spark, order_days, lines=None):
    """Build the orders, line items and customers DataFrames.

    Customer 1 places an order on each given day, by default with one line item of 10.00.
    """
    orders = [(key, 1, day(offset)) for key, offset in enumerate(order_days)]
    if lines is None:
        lines = [(key, Decimal(10), Decimal(0)) for key, _, _ in orders]
    customers_df = table(spark, "c_custkey BIGINT", [(1,), (2,)])
    return (
        table(spark, ORDERS_SCHEMA, orders),
        table(spark, LINES_SCHEMA, lines),
        customers_df,
    )


@pytest.mark.parametrize(
    ("order_days", "gap", "frequency", "bucket"),
    [
        pytest.param([0], None, 0.0, ">180 days", id="one order"),
        pytest.param([None, None], None, 0.0, ">180 days", id="no dates"),
        pytest.param([5, 5], 0.0, 0.0, "≤30 days", id="same day"),
        pytest.param(
            [None, 0, 4, 10], 5.0, 146.1, "≤30 days", id="undated order counts"
        ),
        pytest.param([0, 30], 30.0, 24.35, "≤30 days", id="30"),
        pytest.param([0, 30, 61], 30.5, 17.96, "31‑90 days", id="over 30"),
        pytest.param([0, 90], 90.0, 8.12, "31‑90 days", id="90"),
        pytest.param([0, 180], 180.0, 4.06, "91‑180 days", id="180"),
        pytest.param([0, 181], 181.0, 4.04, ">180 days", id="over 180"),
        pytest.param(
            [*range(12), 390], 32.5, 12.18, "31‑90 days", id="exact half goes up"
        ),
    ],
)
def test_cadence(spark, order_days, gap, frequency, bucket):
    metrics = customers.customer_metrics(*shop(spark, order_days))
    assert_same_rows(metrics, [(1, gap, frequency, 10.0 * len(order_days), bucket)])


def test_order_without_line_items_affects_cadence_but_not_value(spark):
    lines = [
        (0, Decimal(100), Decimal("0.25")),
        (0, Decimal(5), None),
        (9, Decimal(7), Decimal(0)),
    ]
    (row,) = customers.customer_metrics(*shop(spark, [0, 10], lines)).collect()
    assert (row.avg_days_between_orders, row.lifetime_value) == (10.0, 75.0)


def test_customer_requires_line_item_but_net_amount_may_be_null(spark):
    assert customers.customer_metrics(*shop(spark, [0, 10], [])).count() == 0
    assert_same_rows(
        customers.lifetime_value(*shop(spark, [0], [(0, None, None)])), [(1, None)]
    )


def test_intervals_sort_null_dates_first_and_break_ties_by_key(spark):
    orders, _, _ = shop(spark, [7, None, 7, 3, None])
    assert_same_rows(
        customers.compute_order_intervals(orders).drop("o_custkey", "o_orderdate"),
        [
            (1, None, None),
            (4, None, None),
            (3, None, None),
            (0, day(3), 4),
            (2, day(7), 0),
        ],
    )


def test_overdue_requires_strictly_more_than_twice_the_average_interval(spark):
    _, lines, customers_df = shop(spark, [])
    orders = [
        (1, 1, day(0)),
        (2, 1, day(10)),
        (3, 2, day(-1)),
        (4, 2, day(9)),
        (5, None, day(30)),
    ]
    overdue = customer_views.overdue_customers(
        table(spark, ORDERS_SCHEMA, orders), lines, customers_df
    )
    assert_same_rows(overdue, [(2, day(9), 21, 10.0, None)])


def test_metrics_plan_has_no_window_and_scans_each_table_once(spark, awkward):
    plan = get_physical_plan(queries.customer_metrics(spark, awkward))
    assert "Window" not in plan
    assert plan.count("FileScan") == 3
