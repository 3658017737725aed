"""The data quality queries in DuckDB SQL."""

from shelfpulse.plans.customers_sql import CUSTOMER_METRICS_SQL, NET_AMOUNT_EXPR
from shelfpulse.plans.demand_sql import PRODUCT_DEMAND_SQL
from shelfpulse.sources.tables import WHOLESALE


def null_counts_sql(table: str) -> str:
    """Build a query that runs the not-null test on every column of a table."""
    return f"""
        SELECT '{table}' AS table_name, column_name, row_count, row_count - filled AS failures,
               failures = 0 AS passed
        FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {table})
              ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)"""


def _rule_sql(table: str, rule: str, failure_condition: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS row_count,
               count(*) FILTER ({failure_condition}) AS failures, failures = 0 AS passed
        FROM {table}"""


def _relationship_sql(
    name: str, child_table: str, foreign_key: str, parent_table: str, parent_key: str
) -> str:
    return f"""
        SELECT '{name}' AS link, count(*) AS child_rows,
               count(*) FILTER ({foreign_key} IS NULL) AS null_rows,
               count({foreign_key}) FILTER ({parent_key} IS NULL) AS orphan_rows,
               count(DISTINCT {foreign_key}) FILTER ({parent_key} IS NULL) AS orphan_keys,
               (SELECT count(*) FROM {parent_table} ANTI JOIN {child_table} ON {foreign_key} = {parent_key})
                   AS childless_parents
        FROM {child_table} LEFT JOIN {parent_table} ON {foreign_key} = {parent_key}"""


def _delays_sql(table: str, date_col: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, date_trunc('month', {date_col})::DATE AS month_start,
               count(*) AS row_count, count(*) FILTER (delay > 1) AS late_rows,
               avg(delay) AS avg_delay_days, max(delay)::INT AS max_delay_days
        FROM (SELECT {date_col}, loaded_at::DATE - {date_col} AS delay FROM {table} WHERE {date_col} IS NOT NULL)
        GROUP BY month_start"""


def _key_tests_sql(model: str, query: str, key_col: str) -> str:
    return f"""(
        WITH model AS ({query}),
        tests(test, failures) AS (
            SELECT 'unique', count(*)
            FROM (SELECT {key_col} FROM model GROUP BY {key_col} HAVING count({key_col}) > 1)
            UNION ALL
            SELECT 'not_null', count(*) FROM model WHERE {key_col} IS NULL)
        SELECT '{model}' AS model, test, (SELECT count(*) FROM model) AS row_count, failures,
               failures = 0 AS passed
        FROM tests)"""


DQ_UNIQUE_SQL = """
    SELECT *, count(*) AS n_records FROM (
        SELECT 'src_orders' AS table_name, o_orderkey AS key_value, NULL::INT AS line_number
        FROM src_orders
        UNION ALL SELECT 'src_lineitem', l_orderkey, l_linenumber FROM src_lineitem
        UNION ALL SELECT 'customer_versions', c_custkey, NULL
        FROM customer_versions WHERE is_current)
    GROUP BY ALL HAVING count(key_value) > 1"""

DQ_NOT_NULL_SQL = " UNION ALL ".join(map(null_counts_sql, WHOLESALE))

_MALFORMED_TEXT_PATTERN = r"'^$|^ | $|\p{Ll}'"
_FAILURE_CONDITIONS = {
    "src_lineitem": {
        "known_return_flag": "l_returnflag NOT IN ('S', 'C')",
        "known_line_status": "l_linestatus NOT IN ('D', 'W')",
        "clean_ship_mode": f"regexp_matches(l_shipmode, {_MALFORMED_TEXT_PATTERN})",
        "sale_is_positive": "l_returnflag = 'S' AND l_quantity <= 0",
        "credit_is_negative": "l_returnflag = 'C' AND l_quantity >= 0",
        "discount_is_a_fraction": "l_discount < 0 OR l_discount >= 1",
        "received_after_shipping": "l_receiptdate < l_shipdate",
    },
    "src_orders": {
        "known_order_status": "o_orderstatus NOT IN ('D', 'W', 'X')",
        "loaded_after_ordering": "loaded_at < o_orderdate",
    },
    "src_customers": {
        "clean_segment": f"regexp_matches(c_mktsegment, {_MALFORMED_TEXT_PATTERN})"
    },
}

DQ_VALUE_RULES_SQL = " UNION ALL ".join(
    _rule_sql(table, rule, failure_condition)
    for table, rules in _FAILURE_CONDITIONS.items()
    for rule, failure_condition in rules.items()
)

DQ_RELATIONSHIPS_SQL = " UNION ALL ".join(
    [
        _relationship_sql(
            "line_order", "src_lineitem", "l_orderkey", "src_orders", "o_orderkey"
        ),
        _relationship_sql(
            "line_product", "src_lineitem", "l_partkey", "src_products", "p_partkey"
        ),
        _relationship_sql(
            "order_customer", "src_orders", "o_custkey", "src_customers", "c_custkey"
        ),
    ]
)

DEMAND_RECONCILIATION_SQL = """
    SELECT fate, count(*) AS line_count, count(DISTINCT l_partkey) AS products,
           coalesce(sum(l_quantity), 0)::DOUBLE AS qty
    FROM (
        SELECT l_partkey, l_quantity, CASE
            WHEN l_partkey IS NULL THEN 'no_product'
            WHEN l_partkey NOT IN (SELECT p_partkey FROM src_products) THEN 'unknown_product'
            WHEN l_shipdate IS NULL THEN 'no_ship_date'
            WHEN (SELECT count(o_orderdate) FROM src_orders) = 0 THEN 'no_calendar'
            WHEN l_shipdate < (SELECT min(o_orderdate) FROM src_orders) THEN 'before_calendar'
            WHEN l_shipdate > (SELECT max(o_orderdate) FROM src_orders) THEN 'after_calendar'
            ELSE 'counted' END AS fate
        FROM src_lineitem)
    GROUP BY fate"""

VALUE_RECONCILIATION_SQL = f"""
    SELECT CASE WHEN o_orderkey IS NULL THEN 'unknown_order'
                WHEN o_custkey IS NULL THEN 'no_customer'
                WHEN c_custkey IS NULL THEN 'unknown_customer' ELSE 'counted' END AS fate,
           count(DISTINCT l_orderkey) AS orders, count(*) AS line_count,
           coalesce(sum({NET_AMOUNT_EXPR}), 0)::DOUBLE AS net
    FROM src_lineitem
    LEFT JOIN src_orders ON o_orderkey = l_orderkey
    LEFT JOIN src_customers ON c_custkey = o_custkey
    GROUP BY fate"""

REDELIVERY_IMPACT_SQL = f"""
    WITH deliveries AS (
        SELECT date_trunc('month', first(l_shipdate) OVER line)::DATE AS month_start,
               row_number() OVER line = 1 AS newest, l_quantity AS units, {NET_AMOUNT_EXPR} AS worth
        FROM src_lineitem
        WINDOW line AS (PARTITION BY l_orderkey, l_linenumber ORDER BY loaded_at DESC))
    SELECT month_start, count(*) FILTER (newest) AS line_count,
           coalesce(sum(units) FILTER (newest), 0)::DOUBLE AS qty,
           coalesce(sum(worth) FILTER (newest), 0)::DOUBLE AS net,
           count(*) FILTER (NOT newest) AS excess_rows,
           coalesce(sum(units) FILTER (NOT newest), 0)::DOUBLE AS excess_qty,
           coalesce(sum(worth) FILTER (NOT newest), 0)::DOUBLE AS excess_net
    FROM deliveries GROUP BY month_start"""

LATE_ARRIVALS_SQL = " UNION ALL ".join(
    [
        _delays_sql("src_orders", "o_orderdate"),
        _delays_sql("src_lineitem", "l_shipdate"),
    ]
)

MODEL_VIEWS_TESTED_SQL = " UNION ALL ".join(
    [
        _key_tests_sql("product_demand", PRODUCT_DEMAND_SQL, "partkey"),
        _key_tests_sql("customer_metrics", CUSTOMER_METRICS_SQL, "c_custkey"),
        _key_tests_sql(
            "current_customers", "FROM customer_versions WHERE is_current", "c_custkey"
        ),
    ]
)
