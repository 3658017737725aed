"""Batch DuckDB SQL that computes each streaming job's final state from the full input."""

from shelfpulse.plans.customers_sql import (
    INTERVAL_BUCKET_EXPR,
    ORDER_INTERVALS_SQL,
    spend_sql,
)
from shelfpulse.plans.demand_sql import PRODUCT_DEMAND_SQL
from shelfpulse.plans.history_sql import ATTRIBUTES

STREAM_BRONZE_LANDING_SQL = """
    SELECT loaded_at::DATE AS load_date, count(*) AS row_count,
           count(DISTINCT l_orderkey) AS order_count, coalesce(sum(l_quantity), 0)::DOUBLE AS qty
    FROM src_lineitem GROUP BY load_date"""

STREAM_LINE_CHECKS_SQL = """
    SELECT l_orderkey, l_linenumber, l_partkey, l_shipdate, l_quantity, l_extendedprice, l_discount,
           CASE WHEN l_partkey IS NULL THEN 'l_partkey'
                WHEN l_shipdate IS NULL THEN 'l_shipdate'
                WHEN l_quantity IS NULL THEN 'l_quantity'
                WHEN l_extendedprice IS NULL THEN 'l_extendedprice'
                WHEN l_discount IS NULL THEN 'l_discount'
                ELSE 'accepted' END AS verdict
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM src_lineitem)"""

STREAM_DAILY_PART_QTY_SQL = """
    SELECT l_partkey, l_shipdate, sum(l_quantity)::DOUBLE AS qty, count(*) AS line_count,
           count(*) FILTER (loaded_at::DATE - l_shipdate > 1) AS late_lines
    FROM src_lineitem WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL GROUP BY ALL"""

STREAM_PRODUCT_DEMAND_SQL = PRODUCT_DEMAND_SQL

STREAM_CUSTOMER_CADENCE_SQL = f"""
    SELECT o_custkey, count(*) AS order_count, min(o_orderdate) AS first_order,
           max(o_orderdate) AS last_order, avg(interval_days) AS avg_days_between_orders,
           max(interval_days) AS longest_gap_days, {INTERVAL_BUCKET_EXPR} AS interval_bucket
    FROM ({ORDER_INTERVALS_SQL}) GROUP BY o_custkey"""

STREAM_LIFETIME_VALUE_SQL = f"""
    SELECT c_custkey, line_count, net::DOUBLE AS lifetime_value FROM ({spend_sql()})"""

STREAM_SCD2_HISTORY_SQL = f"""
    WITH winners AS (
        SELECT * FROM customer_extracts WHERE c_custkey IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY c_custkey, extract_ts ORDER BY loaded_at DESC, {ATTRIBUTES}) = 1),
    openers AS (
        SELECT c_custkey, {ATTRIBUTES}, extract_ts AS _start_ts FROM winners
        QUALIFY ({ATTRIBUTES}) IS DISTINCT FROM
                lag(({ATTRIBUTES})) OVER (PARTITION BY c_custkey ORDER BY extract_ts))
    SELECT *, lead(_start_ts) OVER (PARTITION BY c_custkey ORDER BY _start_ts) AS _end_ts,
           _end_ts IS NULL AS is_current
    FROM openers"""
