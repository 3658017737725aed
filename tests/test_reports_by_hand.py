"""Compare reports on a small synthetic dataset with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shelfpulse.plans import demand, history, quality, warehouse
from tests.datasets import write_data_folder
from tests.support import assert_same_rows

EARLY = datetime(1992, 6, 1)
LATE = datetime(1993, 6, 1)
JANUARY = date(1992, 1, 1)
FEBRUARY = date(1992, 2, 1)


def make_order(order_key, customer_key, order_date, status="D", loaded=EARLY):
    columns = ("o_orderkey", "o_custkey", "o_orderdate", "o_orderstatus", "loaded_at")
    return dict(zip(columns, (order_key, customer_key, order_date, status, loaded)))


def line(
    order_key, part_key, ship_date, qty, price, discount="0", loaded=EARLY, **overrides
):
    amounts = zip(
        ("l_quantity", "l_extendedprice", "l_discount"), (qty, price, discount)
    )
    row = {
        "l_orderkey": order_key,
        "l_linenumber": 1,
        "l_partkey": part_key,
        "l_shipdate": ship_date,
    }
    return (
        row
        | {name: Decimal(value) for name, value in amounts}
        | {"loaded_at": loaded}
        | overrides
    )


def version(year, month, name, segment):
    scd_fields = {"_start_ts": datetime(year, month, 1), "is_current": False}
    return {"c_custkey": 1, "c_name": name, "c_mktsegment": segment} | scd_fields


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a dataset whose orders span 10 days, extended to 60 by an order loaded a year late."""
    tables = {
        "src_orders": [
            make_order(1, 1, JANUARY),
            make_order(2, None, JANUARY + timedelta(days=9), status="?"),
            make_order(3, 99, None),
            make_order(4, 1, date(1992, 2, 29), loaded=LATE),
        ],
        "src_lineitem": [
            line(1, 1, JANUARY, 2, 100, "0.10", l_returnflag="C", l_shipmode="air "),
            line(2, 2, JANUARY, 5, 40, l_returnflag="S", l_shipmode="AIR"),
            line(2, 2, FEBRUARY, 5, 30, loaded=LATE),
            line(3, None, None, 1, 20, "1.50"),
            line(8, None, JANUARY, 3, 7),
        ],
        "src_products": [{"p_partkey": key, "loaded_at": EARLY} for key in (1, 2, 3)],
        "src_customers": [{"c_custkey": 1, "c_mktsegment": "", "loaded_at": EARLY}],
        "customer_versions": [
            version(1992, 1, "Ash", "RETAIL"),
            version(1992, 2, "Ash", "Retail "),
            version(1992, 3, "Birch", "TRADE"),
            version(1993, 1, "Birch", "TRADE"),
            version(1993, 2, None, "TRADE"),
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("shop"), tables)


def test_calendar_includes_both_endpoints_and_leap_day(spark, shop):
    assert_same_rows(
        demand.order_date_bounds(spark, shop), [(JANUARY, date(1992, 2, 29), 60)]
    )


def test_reconciliation_accounts_for_all_net_revenue(spark, shop):
    assert_same_rows(
        quality.value_reconciliation(spark, shop),
        [
            ("counted", 1, 1, 90.0),
            ("no_customer", 1, 2, 70.0),
            ("unknown_customer", 1, 1, -10.0),
            ("unknown_order", 1, 1, 7.0),
        ],
    )


def test_redelivery_impact_is_attributed_to_corrected_ship_month(spark, shop):
    assert_same_rows(
        quality.redelivery_impact(spark, shop),
        [
            (JANUARY, 2, 5.0, 97.0, 0, 0.0, 0.0),
            (FEBRUARY, 1, 5.0, 30.0, 1, 5.0, 40.0),
            (None, 1, 1.0, -10.0, 0, 0.0, 0.0),
        ],
    )


def test_products_become_smooth_when_threshold_exceeds_their_adi(spark, shop):
    # Product 1 has ADI 60 and cv2 60, product 2 has ADI 30 and cv2 29.5, and product 3 never sold.
    classes_by_thresholds = {
        (7, 14): [("Lumpy", 3, 12.0)],
        (30, 50): [("Lumpy", 2, 2.0), ("Smooth", 1, 10.0)],
        (90, 180): [("Lumpy", 1, 0.0), ("Smooth", 2, 12.0)],
    }
    expected = [
        (threshold + 1.0, float(threshold), *row)
        for thresholds, rows in classes_by_thresholds.items()
        for threshold in thresholds
        for row in rows
    ]
    assert_same_rows(demand.demand_border_sweep(spark, shop), expected)


def test_longer_calendar_reclassifies_single_sale_product_as_lumpy(spark, shop):
    changes = warehouse.demand_class_changes(spark, shop)
    assert_same_rows(changes, [(1, datetime(1994, 1, 1), "Smooth", "Lumpy")])


def test_value_rules_count_violations_and_allow_nulls(spark, shop):
    results = quality.dq_value_rules(spark, shop).collect()
    assert len(results) == 10
    assert_same_rows(
        [row[:4] for row in results if not row.passed],
        [
            ("src_lineitem", "clean_ship_mode", 5, 1),
            ("src_lineitem", "credit_is_negative", 5, 1),
            ("src_lineitem", "discount_is_a_fraction", 5, 1),
            ("src_orders", "known_order_status", 4, 1),
            ("src_customers", "clean_segment", 1, 1),
        ],
    )


def test_changes_are_classified_as_single_column_null_or_cosmetic(spark, shop):
    assert_same_rows(
        history.history_change_causes(spark, shop),
        [
            (1992, "c_mktsegment", 2, 1, 0, 1),
            (1992, "c_name", 1, 0, 0, 0),
            (1993, "c_name", 1, 1, 1, 0),
        ],
    )
