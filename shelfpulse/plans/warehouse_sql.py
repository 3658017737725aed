"""Expected output of the warehouse jobs, as DuckDB SQL that recomputes every run in full."""

from collections.abc import Callable

from shelfpulse.plans.customers_sql import (
    CUSTOMER_METRICS_SQL,
    NET_AMOUNT_EXPR,
    metrics_sql,
)
from shelfpulse.plans.demand_sql import (
    PRODUCT_DEMAND_SQL,
    classified_sql,
    days_sql,
    series_sql,
)
from shelfpulse.plans.quality_sql import null_counts_sql
from shelfpulse.sources.tables import WHOLESALE

_DEMAND_VALUES = ("round(ADI, 6)", "round(cv2, 6)", "round(avg_qty, 6)", "demand_class")
_METRIC_VALUES = (
    "round(avg_days_between_orders, 6)",
    "round(purchase_freq_per_year, 6)",
    "round(lifetime_value, 6)",
    "interval_bucket",
)


def _loaded_before_sql(table: str, cutoff: str) -> str:
    return f"(SELECT * FROM {table} WHERE loaded_at < TIMESTAMP '{cutoff}')"


def _demand_as_of_sql(time: str) -> str:
    tables = ("src_orders", "src_lineitem", "src_products")
    orders, lines, products = [_loaded_before_sql(table, time) for table in tables]
    return classified_sql(series_sql(lines, products, days_sql(orders)))


def _metrics_as_of_sql(time: str) -> str:
    tables = ("src_orders", "src_lineitem", "src_customers")
    return metrics_sql(*[_loaded_before_sql(table, time) for table in tables])


def _runs(as_of_sql: Callable[[str], str], *past_runs: str) -> str:
    schedule = [(time, time) for time in past_runs] + [("1995-04-01", "infinity")]
    return " UNION ALL ".join(
        f"SELECT *, TIMESTAMP '{time}' AS _start_ts FROM ({as_of_sql(cutoff)})"
        for time, cutoff in schedule
    )


def _close_only_history_sql(
    runs_sql: str, key: str, tracked_exprs: tuple[str, ...]
) -> str:
    has_changed = " OR ".join(
        f"{expr} <> first({expr}) OVER own" for expr in tracked_exprs
    )
    return f"""
        SELECT * EXCLUDE (differs),
               min(_start_ts) FILTER (differs) OVER (PARTITION BY {key}) AS _end_ts,
               _end_ts IS NULL AS is_current
        FROM (SELECT *, {has_changed} AS differs FROM ({runs_sql})
              WINDOW own AS (PARTITION BY {key} ORDER BY _start_ts))
        QUALIFY _start_ts = min(_start_ts) OVER (PARTITION BY {key})"""


def _full_history_sql(runs_sql: str, key: str, tracked_exprs: tuple[str, ...]) -> str:
    has_changed = " OR ".join(
        f"{expr} IS DISTINCT FROM lag({expr}) OVER own" for expr in tracked_exprs
    )
    return f"""
        SELECT *, lead(_start_ts) OVER (PARTITION BY {key} ORDER BY _start_ts) AS _end_ts,
               _end_ts IS NULL AS is_current
        FROM (SELECT * FROM ({runs_sql}) WINDOW own AS (PARTITION BY {key} ORDER BY _start_ts)
              QUALIFY {has_changed})"""


def _profile_sql(table: str, key: str) -> str:
    return f"""
        SELECT table_name, row_count, count(*)::INT AS column_count,
               (SELECT count(DISTINCT {key}) FROM {table}) AS distinct_keys,
               sum(failures)::BIGINT AS null_cells
        FROM ({null_counts_sql(table)}) GROUP BY table_name, row_count"""


BRONZE_LANDING_SQL = " UNION ALL ".join(
    [
        _profile_sql("src_orders", "o_orderkey"),
        _profile_sql("src_lineitem", "l_orderkey"),
        _profile_sql("src_products", "p_partkey"),
    ]
)

BRONZE_LINE_UPSERT_SQL = """
    SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, l_extendedprice, l_discount,
           l_shipdate, loaded_at
    FROM src_lineitem
    QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY loaded_at DESC) = 1"""

_TRIAL_DAYS = """(
    SELECT generate_series(min(o_orderdate), DATE '1992-01-05', INTERVAL 1 DAY)::DATE[]
    FROM src_orders)"""

SILVER_DEMAND_LOAD_SQL = f"""
    SELECT *, TIMESTAMP '1995-04-01' AS _start_ts, NULL::TIMESTAMP AS _end_ts, true AS is_current
    FROM ({classified_sql(series_sql(days=_TRIAL_DAYS))})"""

PRODUCT_CURATION_SQL = _close_only_history_sql(
    _runs(_demand_as_of_sql, "1995-01-01"), "partkey", _DEMAND_VALUES
)

CUSTOMER_CURATION_SQL = _close_only_history_sql(
    _runs(_metrics_as_of_sql, "1994-07-01"), "c_custkey", _METRIC_VALUES
)

PRODUCT_DEMAND_HISTORY_SQL = _full_history_sql(
    _runs(_demand_as_of_sql, "1993-01-01", "1994-01-01", "1995-01-01"),
    "partkey",
    _DEMAND_VALUES,
)

CUSTOMER_METRICS_HISTORY_SQL = _full_history_sql(
    _runs(_metrics_as_of_sql, "1994-07-01", "1994-10-01", "1995-01-01"),
    "c_custkey",
    _METRIC_VALUES,
)

DEMAND_CLASS_CHANGES_SQL = f"""
    SELECT partkey, _start_ts AS changed_at,
           lag(demand_class) OVER (PARTITION BY partkey ORDER BY _start_ts)
               AS previous_demand_class,
           demand_class
    FROM ({PRODUCT_DEMAND_HISTORY_SQL}) QUALIFY previous_demand_class <> demand_class"""

DEMAND_CLASSES_SQL = f"SELECT DISTINCT demand_class FROM ({PRODUCT_CURATION_SQL})"

BUCKET_HISTOGRAM_SQL = f"""
    SELECT interval_bucket, count(*) AS row_count FROM ({CUSTOMER_CURATION_SQL}) GROUP BY ALL"""

MEDALLION_RUN_SQL = " UNION ALL ".join(
    [
        f"""SELECT 'product_demand_scd' AS table_name, demand_class AS label, count(*) AS row_count
            FROM ({PRODUCT_DEMAND_SQL}) GROUP BY demand_class""",
        f"""SELECT 'customer_metrics_scd', interval_bucket, count(*)
            FROM ({CUSTOMER_METRICS_SQL}) GROUP BY interval_bucket""",
        *[f"SELECT '{table}', 'all', count(*) FROM {table}" for table in WHOLESALE],
    ]
)

INCREMENTAL_PRODUCT_DEMAND_SQL = f"""
    SELECT fresh.*, earlier.demand_class AS previous_class
    FROM ({PRODUCT_DEMAND_SQL}) fresh
    LEFT JOIN ({_demand_as_of_sql("1994-10-01")}) earlier USING (partkey)"""

INCREMENTAL_CUSTOMER_METRICS_SQL = f"""
    SELECT fresh.*, earlier.interval_bucket AS previous_bucket,
           earlier.lifetime_value AS previous_value
    FROM ({CUSTOMER_METRICS_SQL}) fresh
    LEFT JOIN ({_metrics_as_of_sql("1994-10-01")}) earlier USING (c_custkey)"""

LIVE_MODEL_VIEWS_SQL = " UNION ALL ".join(
    f"""SELECT '{label}' AS reading, 'product_demand' AS model, partkey AS model_key,
               avg_qty AS measure, demand_class
        FROM ({_demand_as_of_sql(time)})
        UNION ALL
        SELECT '{label}', 'customer_metrics', c_custkey, lifetime_value, NULL
        FROM ({_metrics_as_of_sql(time)})"""
    for label, time in (("before", "1994-07-01"), ("after", "infinity"))
)

SALES_STAR_LOAD_SQL = f"""
    SELECT l_orderkey, l_linenumber, p_partkey AS partkey, p_brand, o_orderdate AS order_date,
           c_custkey, _start_ts AS version_start, c_mktsegment, l_quantity, ({NET_AMOUNT_EXPR})::DOUBLE AS net
    FROM src_lineitem
    LEFT JOIN src_products ON p_partkey = l_partkey
    LEFT JOIN src_orders ON o_orderkey = l_orderkey
    LEFT JOIN customer_versions
      ON c_custkey = o_custkey AND _start_ts <= o_orderdate
     AND coalesce(_end_ts, 'infinity') > o_orderdate
    QUALIFY row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY src_lineitem.loaded_at DESC, _start_ts DESC, c_mktsegment) = 1"""

SALES_RESTATEMENT_SQL = f"""
    WITH loads AS (
        SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS load_month FROM src_lineitem),
    counted AS (
        SELECT *, date_trunc('month', l_shipdate)::DATE AS ship_month
        FROM loads JOIN src_lineitem ON date_trunc('month', loaded_at) <= load_month
        QUALIFY row_number() OVER (
            PARTITION BY load_month, l_orderkey, l_linenumber ORDER BY loaded_at DESC) = 1),
    totals AS (
        SELECT load_month, l_partkey, ship_month, count(l_orderkey) AS line_count,
               coalesce(sum(l_quantity), 0) AS units, coalesce(sum({NET_AMOUNT_EXPR}), 0) AS worth
        FROM (FROM counted
              UNION ALL BY NAME FROM loads, (SELECT DISTINCT l_partkey, ship_month FROM counted))
        GROUP BY ALL)
    SELECT load_month, l_partkey, ship_month, line_count,
           units::DOUBLE AS qty, worth::DOUBLE AS net,
           line_count - lag(line_count, 1, 0) OVER own AS line_change,
           (units - lag(units, 1, 0) OVER own)::DOUBLE AS qty_change,
           (worth - lag(worth, 1, 0) OVER own)::DOUBLE AS net_change
    FROM totals WINDOW own AS (PARTITION BY l_partkey, ship_month ORDER BY load_month)
    QUALIFY line_change <> 0 OR qty_change <> 0 OR net_change <> 0"""
