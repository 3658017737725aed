"""Data quality rules for the source tables.

Each rule is a predicate that valid rows satisfy. Missing values are covered by the not-null test,
so a rule that evaluates to null passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse.functions.dates import load_delay_days, order_date

# Source system codes for line type and for line or order status.
SALE, CREDIT = "S", "C"
DISPATCHED, WAITING, CANCELLED = "D", "W", "X"


def normalize_code(text: Column) -> Column:
    """Trim and uppercase text to match the canonical format of the source's codes."""
    return F.upper(F.trim(text))


def line_rules() -> dict[str, Column]:
    """Return the validation rules for order lines, keyed by name."""
    return_flag = F.col("l_returnflag")
    qty = F.col("l_quantity")
    discount = F.col("l_discount")
    return {
        "known_return_flag": return_flag.isin(SALE, CREDIT),
        "known_line_status": F.col("l_linestatus").isin(DISPATCHED, WAITING),
        "clean_ship_mode": _is_normalized_code("l_shipmode"),
        "sale_is_positive": F.when(return_flag == SALE, qty > 0),
        "credit_is_negative": F.when(return_flag == CREDIT, qty < 0),
        "discount_is_a_fraction": (discount >= 0) & (discount < 1),
        "received_after_shipping": F.col("l_receiptdate") >= F.col("l_shipdate"),
    }


def order_rules() -> dict[str, Column]:
    """Return the validation rules for orders, keyed by name."""
    return {
        "known_order_status": F.col("o_orderstatus").isin(
            DISPATCHED, WAITING, CANCELLED
        ),
        "loaded_after_ordering": load_delay_days(order_date()) >= 0,
    }


def customer_rules() -> dict[str, Column]:
    """Return the validation rules for the customer master, keyed by name."""
    return {"clean_segment": _is_normalized_code("c_mktsegment")}


def _is_normalized_code(column_name: str) -> Column:
    """Check that a code is normalized and non-empty.

    Reports compare codes exactly, so each formatting variant would form a separate group.
    """
    code = F.col(column_name)
    return (code == normalize_code(code)) & (code != "")
