"""DuckDB reference SQL for the customer queries, with intervals computed explicitly per order."""

from shelfpulse.plans.demand_sql import PRODUCT_DEMAND_SQL

NET_AMOUNT_EXPR = "l_extendedprice * (1 - l_discount)"

INTERVAL_BUCKET_EXPR = """
    CASE WHEN avg_days_between_orders <= 30 THEN '≤30 days'
         WHEN avg_days_between_orders <= 90 THEN '31‑90 days'
         WHEN avg_days_between_orders <= 180 THEN '91‑180 days'
         ELSE '>180 days' END"""


def intervals_sql(orders: str = "src_orders") -> str:
    """Build SQL for the days since each previous order, including orders with no customer key."""
    return f"""
        SELECT o_orderkey, o_custkey, day AS o_orderdate, lag(day) OVER own AS prev_date,
               (day - lag(day) OVER own)::INT AS interval_days
        FROM (SELECT o_orderkey, o_custkey, o_orderdate::DATE AS day FROM {orders})
        WINDOW own AS (PARTITION BY o_custkey ORDER BY day NULLS FIRST, o_orderkey)"""


def cadence_sql(orders: str = "src_orders") -> str:
    """Build SQL for per-customer mean interval, first/last order, count and yearly frequency."""
    return f"""
        SELECT o_custkey, avg(interval_days) AS avg_days_between_orders,
               min(o_orderdate) AS first_order, max(o_orderdate) AS last_order,
               count(*) AS order_count,
               coalesce((order_count * 365250 // nullif(last_order - first_order, 0) + 5) // 10, 0)
                   / 100 AS purchase_freq_per_year
        FROM ({intervals_sql(orders)}) GROUP BY o_custkey"""


def spend_sql(
    orders: str = "src_orders",
    lines: str = "src_lineitem",
    customers: str = "src_customers",
) -> str:
    """Build SQL for ``c_custkey``, ``line_count`` and exact ``net`` of customers with line items."""
    return f"""
        SELECT c_custkey, count(*) AS line_count, sum({NET_AMOUNT_EXPR}) AS net
        FROM {lines}
        JOIN {orders} ON o_orderkey = l_orderkey
        JOIN {customers} ON c_custkey = o_custkey
        GROUP BY c_custkey"""


def metrics_sql(
    orders: str = "src_orders",
    lines: str = "src_lineitem",
    customers: str = "src_customers",
) -> str:
    """Build SQL for per-customer mean interval, frequency, lifetime value and interval bucket."""
    return f"""
        SELECT c_custkey, avg_days_between_orders, purchase_freq_per_year,
               net::DOUBLE AS lifetime_value, {INTERVAL_BUCKET_EXPR} AS interval_bucket
        FROM ({spend_sql(orders, lines, customers)})
        JOIN ({cadence_sql(orders)}) ON o_custkey = c_custkey"""


ORDER_INTERVALS_SQL = f"SELECT * FROM ({intervals_sql()}) WHERE o_custkey IS NOT NULL"

CUSTOMER_CADENCE_SQL = cadence_sql()

ORDER_NET_SQL = f"SELECT l_orderkey, sum({NET_AMOUNT_EXPR}) AS order_net FROM lineitem GROUP BY l_orderkey"

CUSTOMER_LIFETIME_VALUE_SQL = f"""
    SELECT c_custkey, net::DOUBLE AS lifetime_value FROM ({spend_sql()})"""

CUSTOMER_METRICS_SQL = metrics_sql()

TPCH_CUSTOMER_METRICS_SQL = metrics_sql("orders", "lineitem", "customer")

BUCKET_MIGRATION_SQL = f"""
    WITH dated AS (SELECT * FROM ({ORDER_INTERVALS_SQL}) WHERE o_orderdate IS NOT NULL),
    seen AS (
        SELECT *, unnest(generate_series(year(o_orderdate), last_year))::INT AS to_year
        FROM (SELECT *, max(year(o_orderdate)) OVER () AS last_year FROM dated)),
    gaps AS (
        SELECT o_custkey, to_year, avg(interval_days) AS avg_days_between_orders
        FROM seen GROUP BY ALL),
    moves AS (
        SELECT to_year, {INTERVAL_BUCKET_EXPR} AS to_bucket,
               lag(to_bucket, 1, 'new') OVER (PARTITION BY o_custkey ORDER BY to_year)
                   AS from_bucket
        FROM gaps)
    SELECT to_year, from_bucket, to_bucket, count(*) AS customers FROM moves GROUP BY ALL"""

_CUSTOMER_ACTIVITY = f"""(
    SELECT *, ((SELECT max(o_orderdate) FROM src_orders) - last_order)::INT AS days_silent
    FROM src_customers
    JOIN ({cadence_sql()}) ON o_custkey = c_custkey
    LEFT JOIN ({spend_sql()}) USING (c_custkey))"""

OVERDUE_CUSTOMERS_SQL = f"""
    SELECT c_custkey, last_order, days_silent, avg_days_between_orders,
           net::DOUBLE AS lifetime_value
    FROM {_CUSTOMER_ACTIVITY} WHERE first_order < last_order AND days_silent > 2 * avg_days_between_orders"""

CUSTOMER_RFM_SQL = f"""
    SELECT c_custkey, days_silent AS recency_days, order_count, spend::DOUBLE AS net_spend,
           (1 + 5 * (rank() OVER (ORDER BY days_silent DESC) - 1) // everyone)::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // everyone)::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // everyone)::INT AS m_score
    FROM (SELECT *, coalesce(net, 0) AS spend, count(*) OVER () AS everyone
          FROM {_CUSTOMER_ACTIVITY} WHERE last_order IS NOT NULL)"""

COHORT_VALUE_SQL = f"""
    WITH used AS (
        SELECT o_orderkey, o_custkey, date_trunc('month', o_orderdate)::DATE AS month,
               min(month) OVER (PARTITION BY o_custkey) AS cohort
        FROM src_orders JOIN src_customers ON c_custkey = o_custkey WHERE o_orderdate IS NOT NULL),
    active AS (
        SELECT cohort, date_diff('month', cohort, month)::INT AS age_months,
               count(DISTINCT o_custkey) AS customers, sum({NET_AMOUNT_EXPR}) AS net
        FROM used LEFT JOIN src_lineitem ON l_orderkey = o_orderkey GROUP BY ALL),
    grid AS (
        SELECT *, unnest(generate_series(0, date_diff('month', cohort, latest)))::INT AS age_months
        FROM (SELECT cohort, count(DISTINCT o_custkey) AS cohort_size,
                     max(max(month)) OVER () AS latest
              FROM used GROUP BY cohort))
    SELECT cohort, age_months, cohort_size, coalesce(customers, 0) AS active_customers,
           coalesce(net, 0)::DOUBLE AS net_spend,
           sum(coalesce(net, 0)) OVER (PARTITION BY cohort ORDER BY age_months) / cohort_size
               AS value_per_customer
    FROM grid LEFT JOIN active USING (cohort, age_months)"""

TOP_CUSTOMERS_BY_SEGMENT_SQL = f"""
    SELECT c_mktsegment,
           (row_number() OVER (PARTITION BY c_mktsegment ORDER BY net DESC, c_custkey))::INT
               AS value_rank,
           c_custkey, net::DOUBLE AS lifetime_value,
           net / nullif(sum(net) OVER (PARTITION BY c_mktsegment), 0) AS segment_share
    FROM ({spend_sql()}) JOIN src_customers USING (c_custkey)
    WHERE net IS NOT NULL QUALIFY value_rank <= 10"""

VALUE_BY_REGION_SQL = f"""
    WITH placed AS (
        SELECT coalesce(r_name, 'UNKNOWN') AS r_name, coalesce(n_name, 'UNKNOWN') AS n_name, net
        FROM ({spend_sql("orders", "lineitem", "customer")}) JOIN customer USING (c_custkey)
        LEFT JOIN nation ON n_nationkey = c_nationkey
        LEFT JOIN region ON r_regionkey = n_regionkey)
    SELECT CASE grouping(r_name, n_name) WHEN 0 THEN 'nation' WHEN 1 THEN 'region' ELSE 'all' END
               AS level,
           r_name, n_name, count(*) AS customers, sum(net) AS total_value, avg(net) AS avg_value
    FROM placed GROUP BY ROLLUP (r_name, n_name) HAVING count(*) > 0"""

SPEND_BY_DEMAND_CLASS_SQL = f"""
    SELECT interval_bucket, demand_class, count(*) AS line_count,
           count(DISTINCT c_custkey) AS customers, count(DISTINCT partkey) AS products,
           coalesce(sum({NET_AMOUNT_EXPR}), 0)::DOUBLE AS net_spend
    FROM src_lineitem
    JOIN ({PRODUCT_DEMAND_SQL}) ON partkey = l_partkey
    JOIN src_orders ON o_orderkey = l_orderkey
    JOIN ({CUSTOMER_METRICS_SQL}) ON c_custkey = o_custkey
    GROUP BY ALL"""
