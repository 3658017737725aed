"""DuckDB reference SQL for the demand queries, computed directly on the dense daily series."""

_QUADRANT = """
    CASE WHEN cv2 IS NULL THEN NULL
         WHEN ADI < 1.32 THEN if(round(cv2, 9) < 0.49, 'Smooth', 'Erratic')
         ELSE if(round(cv2, 9) < 0.49, 'Intermittent', 'Lumpy') END"""

_MEASURES = """
    count(*) / nullif(count(*) FILTER (qty > 0), 0) AS ADI,
    var_samp(qty) / nullif(pow(sum(qty) / count(*), 2), 0) AS cv2,
    sum(qty) / count(*) AS avg_qty"""

_POSITIVE_MEASURES = """
    count(*) / nullif(count(*) FILTER (qty > 0), 0) AS ADI,
    var_samp(qty) FILTER (qty > 0) / pow(avg(qty) FILTER (qty > 0), 2) AS cv2"""

# Numerator and denominator of cv2, for exact comparisons against the class thresholds.
_CV2_PARTS = """
    count(*) * (count(*) * sum(qty * qty) - sum(qty) * sum(qty)) AS cv2_top,
    nullif((count(*) - 1) * sum(qty) * sum(qty), 0) AS cv2_bottom"""


def _daily_class_sql(smooth_adi: str = "51", smooth_cv2: str = "50") -> str:
    return f"""
        CASE WHEN ADI < {smooth_adi} AND cv2_top <= {smooth_cv2} * cv2_bottom THEN 'Smooth'
             WHEN ADI >= 1.32 AND 100 * cv2_top < 49 * cv2_bottom THEN 'Intermittent'
             WHEN ADI < 1.32 AND 100 * cv2_top >= 49 * cv2_bottom THEN 'Erratic'
             ELSE 'Lumpy' END"""


def days_sql(table: str = "src_orders", column: str = "o_orderdate") -> str:
    """Build a subquery that returns the list of all dates in a date column's range."""
    return f"""(
        SELECT generate_series(min({column})::DATE, max({column})::DATE, INTERVAL 1 DAY)::DATE[]
        FROM {table})"""


def series_sql(
    lines: str = "src_lineitem", products: str = "src_products", days: str = days_sql()
) -> str:
    """Build a subquery for the dense daily series ``partkey, day, qty``."""
    return f"""(
        SELECT partkey, day, coalesce(sum(l_quantity), 0) AS qty
        FROM (SELECT p_partkey AS partkey, unnest({days}) AS day FROM {products})
        LEFT JOIN {lines} ON l_partkey = partkey AND l_shipdate::DATE = day
        GROUP BY partkey, day)"""


def classified_sql(series: str, keys: str = "partkey") -> str:
    """Build SQL for the demand statistics and demand class of each dense series."""
    return f"""
        SELECT * EXCLUDE (cv2_top, cv2_bottom), {_daily_class_sql()} AS demand_class
        FROM (SELECT {keys}, {_MEASURES}, {_CV2_PARTS} FROM {series} GROUP BY ALL)"""


_SERIES = series_sql()

_WHOLE_MONTHS = f"""(
    SELECT partkey, date_trunc('month', day) AS month, sum(qty)::DOUBLE AS qty,
           row_number() OVER (PARTITION BY partkey ORDER BY month) AS step
    FROM {_SERIES} GROUP BY partkey, month
    HAVING count(*) = dayofmonth(last_day(month)))"""

ORDER_DATE_BOUNDS_SQL = """
    SELECT min(o_orderdate) AS first_day, max(o_orderdate) AS last_day,
           coalesce(last_day - first_day + 1, 0)::INT AS calendar_days
    FROM src_orders"""

CALENDAR_DAYS_SQL = f"SELECT unnest({days_sql('orders')}) AS cal_date"

DAILY_PART_QTY_SQL = """
    SELECT l_partkey, l_shipdate, sum(l_quantity)::DOUBLE AS qty FROM src_lineitem GROUP BY ALL"""

PART_DAILY_SQL = f"SELECT partkey, day AS date, qty::DOUBLE AS qty FROM {_SERIES}"

PRODUCT_STATS_SQL = f"""
    SELECT * EXCLUDE (ADI) FROM (
        SELECT partkey, count(*) AS total_days, count(*) FILTER (qty > 0) AS nonzero_days,
               {_MEASURES}
        FROM {series_sql(days=days_sql("src_lineitem", "l_shipdate"))} GROUP BY partkey)"""

PRODUCT_DEMAND_SQL = classified_sql(_SERIES)

TPCH_PRODUCT_DEMAND_SQL = classified_sql(
    series_sql("lineitem", "part", days_sql("orders"))
)

DEMAND_CLASS_STANDARD_SQL = f"""
    SELECT *, {_QUADRANT} AS demand_class FROM (
        SELECT partkey, count(*) FILTER (qty > 0) AS demand_days, {_POSITIVE_MEASURES}
        FROM {_SERIES} GROUP BY partkey)"""

DEMAND_CLASS_BY_GRAIN_SQL = f"""
    WITH totals AS (
        SELECT partkey, grain, date_trunc(grain, day) AS period, sum(qty) AS qty
        FROM (SELECT *, unnest(['week', 'month']) AS grain FROM {_SERIES}) GROUP BY ALL)
    SELECT *, {_QUADRANT} AS demand_class FROM (
        SELECT partkey, grain, count(*) AS periods, count(*) FILTER (qty > 0) AS demand_periods,
               {_POSITIVE_MEASURES}
        FROM totals GROUP BY partkey, grain)"""

DEMAND_HIERARCHY_SQL = f"""
    WITH pooled AS (
        SELECT CASE grouping(p_mfgr, p_brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'maker' ELSE 'all' END
                   AS level,
               p_mfgr, p_brand, day, count(*) AS products, sum(qty) AS qty
        FROM {_SERIES} JOIN src_products ON p_partkey = partkey
        GROUP BY day, ROLLUP (p_mfgr, p_brand))
    SELECT level, p_mfgr, p_brand, products, {_MEASURES} FROM pooled GROUP BY ALL"""

DEMAND_BY_SEGMENT_SQL = f"""
    WITH sales AS (
        SELECT l_partkey, c_mktsegment AS segment, l_shipdate, l_quantity
        FROM src_lineitem
        JOIN src_products ON p_partkey = l_partkey
        JOIN src_orders ON o_orderkey = l_orderkey
        JOIN src_customers ON c_custkey = o_custkey
        WHERE l_shipdate IN (SELECT unnest({days_sql()}))),
    grid AS (
        SELECT l_partkey AS partkey, segment AS c_mktsegment, unnest({days_sql()}) AS day
        FROM (SELECT DISTINCT l_partkey, segment FROM sales)),
    series AS (
        SELECT partkey, c_mktsegment, day, coalesce(sum(l_quantity), 0) AS qty
        FROM grid LEFT JOIN sales
          ON l_partkey = partkey AND l_shipdate = day AND segment IS NOT DISTINCT FROM c_mktsegment
        GROUP BY ALL)
    {classified_sql("series", "partkey, c_mktsegment")}"""

DEMAND_CLASS_TRANSITIONS_SQL = f"""
    WITH yearly AS ({classified_sql(_SERIES, "partkey, year(day)::INT AS year")})
    SELECT later.year AS to_year, earlier.demand_class AS from_class,
           later.demand_class AS to_class, count(*) AS products
    FROM yearly later
    JOIN yearly earlier ON earlier.partkey = later.partkey AND earlier.year = later.year - 1
    GROUP BY ALL"""

DEMAND_BORDER_SWEEP_SQL = f"""
    WITH measured AS (
        SELECT partkey, sum(qty) AS total, {_MEASURES}, {_CV2_PARTS}
        FROM {_SERIES} GROUP BY partkey),
    tried AS (SELECT *, unnest([7, 14, 30, 50, 90, 180]::DOUBLE[]) AS border FROM measured)
    SELECT border + 1 AS smooth_adi, border AS smooth_cv2,
           {_daily_class_sql("border + 1", "border::INT")} AS demand_class,
           count(*) AS products, sum(total)::DOUBLE AS qty
    FROM tried GROUP BY ALL"""

DEMAND_GAPS_SQL = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (qty > 0) OVER (PARTITION BY partkey ORDER BY day DESC) AS spell
        FROM {_SERIES}),
    spells AS (
        SELECT partkey, spell, count(*) FILTER (qty <= 0)::INT AS length,
               min(day) FILTER (qty > 0) AS demand_day
        FROM numbered GROUP BY ALL)
    SELECT partkey, min(demand_day) AS first_demand, max(demand_day) AS last_demand,
           count(*) FILTER (length > 0) AS dry_spells, max(length) AS longest_dry_days,
           max(if(spell = 0, length, 0)) AS trailing_dry_days
    FROM spells GROUP BY partkey"""

LEAD_TIME_DEMAND_SQL = f"""
    WITH stretches AS (
        SELECT partkey, sum(qty) OVER ahead AS total FROM {_SERIES}
        WINDOW ahead AS (
            PARTITION BY partkey ORDER BY day ROWS BETWEEN CURRENT ROW AND 27 FOLLOWING)
        QUALIFY count(*) OVER ahead = 28),
    ranked AS (
        SELECT *, count(*) OVER (PARTITION BY partkey ORDER BY total) * 100
                  >= count(*) OVER (PARTITION BY partkey) * 95 AS covers
        FROM stretches),
    points AS (
        SELECT *, min(total) FILTER (covers) OVER (PARTITION BY partkey) AS point FROM ranked)
    SELECT partkey, avg(total) AS mean_qty, max(total)::DOUBLE AS max_qty,
           min(point)::DOUBLE AS reorder_point, count(*) FILTER (total > point) AS short_stretches
    FROM points GROUP BY partkey"""

DEMAND_SPIKE_TRIMMING_SQL = f"""
    WITH RECURSIVE series AS {_SERIES},
    remaining AS (
        SELECT partkey, qty, 0 AS cuts FROM series WHERE qty > 0
        UNION ALL
        SELECT partkey, qty, cuts + 1 FROM (
            SELECT *, qty > avg(qty) OVER own + 3 * stddev_samp(qty) OVER own + 1e-6 AS spike
            FROM remaining WINDOW own AS (PARTITION BY partkey))
        QUALIFY NOT spike AND bool_or(spike) OVER (PARTITION BY partkey)),
    kept AS (
        SELECT partkey, cuts, count(*) AS days, sum(qty) AS total FROM remaining
        GROUP BY partkey, cuts QUALIFY cuts = max(cuts) OVER (PARTITION BY partkey)),
    untrimmed AS (
        SELECT partkey, count(*) FILTER (qty > 0) AS days, sum(qty) FILTER (qty > 0) AS total
        FROM series GROUP BY partkey)
    SELECT partkey, coalesce(cuts, 0) AS rounds,
           coalesce(untrimmed.days - kept.days, 0) AS spike_days,
           coalesce(untrimmed.total - kept.total, 0)::DOUBLE AS spike_qty,
           coalesce(kept.days, 0) AS kept_days, kept.total / kept.days AS base_qty
    FROM untrimmed LEFT JOIN kept USING (partkey)"""

ABC_DEMAND_CLASS_SQL = f"""
    WITH earned AS (
        SELECT p_partkey AS partkey, coalesce(any_value(demand_class), 'Lumpy') AS demand_class,
               coalesce(sum(l_extendedprice * (1 - l_discount)), 0) AS net
        FROM src_products LEFT JOIN ({PRODUCT_DEMAND_SQL}) classed ON classed.partkey = p_partkey
        LEFT JOIN src_lineitem ON l_partkey = p_partkey GROUP BY p_partkey),
    ranked AS (
        SELECT *, row_number() OVER best AS revenue_rank,
               if(net > 0, (sum(net) OVER best - net) / sum(greatest(net, 0)) OVER (), NULL)
                   AS share_before
        FROM earned WINDOW best AS (ORDER BY net DESC, partkey))
    SELECT partkey, net::DOUBLE AS revenue, revenue_rank, share_before,
           CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END
               AS abc_class,
           demand_class
    FROM ranked"""

CROSTON_FORECAST_SQL = f"""
    WITH series AS (
        SELECT *, row_number() OVER (PARTITION BY partkey ORDER BY day) AS place FROM {_SERIES}),
    hits AS (
        SELECT *, place - lag(place, 1, 0) OVER (PARTITION BY partkey ORDER BY day) AS wait
        FROM series WHERE qty > 0),
    smoothed AS (
        SELECT partkey,
               list_reduce(list(qty::DOUBLE ORDER BY day), lambda s, x: 0.9 * s + 0.1 * x)
                   AS demand_size,
               list_reduce(list(wait::DOUBLE ORDER BY day), lambda s, x: 0.9 * s + 0.1 * x)
                   AS demand_interval
        FROM hits GROUP BY partkey)
    SELECT *, coalesce(demand_size / demand_interval, 0) AS croston_qty,
           0.95 * croston_qty AS corrected_qty
    FROM (SELECT DISTINCT partkey FROM series) LEFT JOIN smoothed USING (partkey)"""

SMOOTHING_TUNING_SQL = f"""
    WITH RECURSIVE months AS MATERIALIZED {_WHOLE_MONTHS},
    fits AS (
        SELECT partkey, step, unnest(range(1, 10)) / 10 AS alpha, qty AS level, 0::DOUBLE AS squares
        FROM months WHERE step = 1
        UNION ALL
        SELECT months.partkey, months.step, alpha, level + alpha * (qty - level),
               squares + pow(qty - level, 2)
        FROM fits JOIN months ON months.partkey = fits.partkey AND months.step = fits.step + 1),
    best AS (
        SELECT * FROM fits WHERE step > 1 AND step = (SELECT max(step) FROM months)
        QUALIFY squares <= min(squares) OVER (PARTITION BY partkey) * (1 + 1e-9))
    SELECT partkey, alpha, sqrt(squares / (step - 1)) AS rmse, level AS forecast_qty
    FROM best QUALIFY alpha = min(alpha) OVER (PARTITION BY partkey)"""

FORECAST_BACKTEST_SQL = f"""
    WITH forecasts AS (
        SELECT partkey, qty, lag(qty) OVER own AS last_month, lag(qty, 12) OVER own AS last_year,
               avg(qty) OVER (own ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS mean_12
        FROM {_WHOLE_MONTHS} WINDOW own AS (PARTITION BY partkey ORDER BY step) QUALIFY step > 12),
    errors AS (
        SELECT partkey, qty, unnest(['last_month', 'last_year', 'mean_12']) AS method,
               abs(qty - unnest([last_month, last_year, mean_12])) AS miss
        FROM forecasts)
    SELECT demand_class, method, count(*) AS forecasts, avg(miss) AS mae,
           sqrt(avg(miss * miss)) AS rmse, sum(miss) / nullif(sum(abs(qty)), 0) AS wape
    FROM errors JOIN ({PRODUCT_DEMAND_SQL}) USING (partkey) GROUP BY ALL"""

RESTOCK_BACKTEST_SQL = f"""
    WITH RECURSIVE days AS MATERIALIZED (
        SELECT partkey, row_number() OVER own AS step, isodow(day) = 1 AS monday,
               greatest(qty, 0) AS wanted,
               sum(greatest(qty, 0)) OVER (own ROWS 55 PRECEDING) AS recent
        FROM {_SERIES} WINDOW own AS (PARTITION BY partkey ORDER BY day)),
    shelf AS (
        SELECT partkey, 0::BIGINT AS step, 0::DECIMAL(38, 2) AS stock, stock AS lost,
               list_resize([stock], 28, stock) AS ordered
        FROM days WHERE days.step = 1
        UNION ALL
        SELECT partkey, days.step, greatest(stock + ordered[1] - wanted, 0) AS left_over,
               greatest(wanted - stock - ordered[1], 0),
               ordered[2:]
                   || [if(monday, greatest(recent - left_over - list_sum(ordered[2:]), 0), 0)]
        FROM shelf JOIN days USING (partkey) WHERE days.step = shelf.step + 1)
    SELECT partkey, sum(wanted)::DOUBLE AS demand_qty, sum(lost)::DOUBLE AS lost_qty,
           sum(wanted - lost) / nullif(demand_qty, 0) AS fill_rate,
           count(*) FILTER (lost > 0) AS short_days, count(*) FILTER (ordered[28] > 0) AS restocks,
           avg(stock) AS avg_stock, arg_max(stock, step)::DOUBLE AS closing_stock
    FROM shelf JOIN days USING (partkey, step) GROUP BY partkey"""
