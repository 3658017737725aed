"""Sales star schema: three dimensions and a fact table whose foreign keys match exactly one row.

Surrogate keys are derived from natural keys, so they are stable across loads and need no sequence.
Each dimension has one unknown member for null or unmatched foreign keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import order_date
from shelfpulse.functions.digests import HASH_HALVES, digest
from shelfpulse.functions.numbers import line_net_amount
from shelfpulse.operators.calendar import calendar_days
from shelfpulse.operators.ordering import first_per_group
from shelfpulse.operators.scd2 import HistorySpec, has_key
from shelfpulse.operators.timeline import join_as_of
from shelfpulse.sources.tables import LINE_KEY, LOADED_AT

PRODUCT_KEY = "product_key"
DATE_KEY = "date_key"
CUSTOMER_KEY = "customer_key"
UNKNOWN = {PRODUCT_KEY: -1, DATE_KEY: -1, CUSTOMER_KEY: bytes(16)}
_SEGMENT_HISTORY_SPEC = HistorySpec(["c_custkey"], ["c_mktsegment"])


def product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product, with its manufacturer, brand and type."""
    partkey = F.col("p_partkey").alias("partkey")
    members = products.select(_product_key(), partkey, "p_mfgr", "p_brand", "p_type")
    return _with_unknown_member(members, PRODUCT_KEY)


def date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day from first to last order, keyed as ``yyyyMMdd``."""
    day = F.col("cal_date")
    date_parts = {
        "year": F.year,
        "quarter": F.quarter,
        "month": F.month,
        "weekday": F.dayname,
    }
    days = calendar_days(orders, order_date()).select(
        _date_key(day), day.alias("order_date")
    )
    members = days.withColumns(
        {name: extract("order_date") for name, extract in date_parts.items()}
    )
    return _with_unknown_member(members, DATE_KEY)


def customer_dimension(versions: DataFrame) -> DataFrame:
    """Build the customer dimension from a history: one row per customer, start time and segment."""
    start = F.col(_SEGMENT_HISTORY_SPEC.start).alias("version_start")
    members = versions.filter(has_key(_SEGMENT_HISTORY_SPEC)).select(
        "c_custkey", start, "c_mktsegment"
    )
    return _with_unknown_member(
        members.distinct().select(_customer_key("c_custkey"), "*"), CUSTOMER_KEY
    )


def sales_fact(
    lines: DataFrame, orders: DataFrame, products: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return each line's latest record with its three dimension keys, quantity and exact net.

    The customer version is the one valid at 00:00 on the order date, looked up once per order.
    """
    order_lookup = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    order_lookup = join_as_of(
        order_lookup,
        ["o_custkey"],
        order_date(),
        versions,
        _SEGMENT_HISTORY_SPEC,
        _SEGMENT_HISTORY_SPEC.compare,
    )
    order_lookup = order_lookup.select(
        F.col("o_orderkey").alias("l_orderkey"),
        _date_key(order_date()),
        _customer_key("o_custkey"),
    )
    product_lookup = products.select(
        F.col("p_partkey").alias("l_partkey"), _product_key()
    )
    dimension_keys = [
        F.coalesce(name, F.lit(unknown)).alias(name)
        for name, unknown in UNKNOWN.items()
    ]
    return (
        first_per_group(lines, LINE_KEY, [F.desc(LOADED_AT)])
        .join(order_lookup, "l_orderkey", "left")
        .join(product_lookup, "l_partkey", "left")
        .select(
            *LINE_KEY, *dimension_keys, "l_quantity", line_net_amount().alias("net")
        )
    )


def _product_key() -> Column:
    """Build the product surrogate key. The hash is collision-free for a single 64-bit input."""
    return F.xxhash64(F.col("p_partkey").cast("long")).alias(PRODUCT_KEY)


def _date_key(day: Column) -> Column:
    return (F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)).alias(DATE_KEY)


def _customer_key(customer_col: str) -> Column:
    """Build the customer surrogate key, or null if there is no version.

    The key is 16 bytes because an 8-byte hash would collide across billions of versions.
    """
    version_hash = digest(
        F.col(customer_col).cast("long"), "version_start", "c_mktsegment"
    )
    key = F.unhex(
        F.concat(*[F.lpad(F.hex(version_hash[half]), 16, "0") for half in HASH_HALVES])
    )
    return F.when(F.col("version_start").isNotNull(), key).alias(CUSTOMER_KEY)


def _with_unknown_member(members: DataFrame, key: str) -> DataFrame:
    unknown_member = members.sparkSession.range(1, numPartitions=1).select(
        F.lit(UNKNOWN[key]).alias(key)
    )
    return members.unionByName(unknown_member, allowMissingColumns=True)
