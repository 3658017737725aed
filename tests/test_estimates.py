"""Tests for sketches against exact results and for models against held-out outcomes."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from shelfpulse.models import purchases
from shelfpulse.models.clusters import Clusters, cluster_customers, cluster_seasons
from shelfpulse.models.dropout import DropoutModel, purchase_histories
from shelfpulse.models.monthly_demand import MonthlyDemandModel, monthly_sales
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.sketches import PERCENTS
from shelfpulse.plans import estimates
from shelfpulse.plans.customers_sql import (
    NET_AMOUNT_EXPR,
    ORDER_INTERVALS_SQL,
    spend_sql,
)
from shelfpulse.plans.index import all_queries
from shelfpulse.sources.tables import Sources
from tests.datasets import generate_edge_case_tables, write_data_folder
from tests.support import assert_same_rows, get_physical_plan, fetch_sql_rows, table

QUERIES = [
    query for query in all_queries().values() if query.__module__ == estimates.__name__
]

# Per model: the prediction column, and the source table and date column to check for leakage.
PREDICTIONS = {
    "repeat_purchase_model": ("probability", "src_orders", "o_orderdate"),
    "future_value_model": ("predicted_value", "src_orders", "o_orderdate"),
    "demand_forecast_model": ("forecast_qty", "src_lineitem", "l_shipdate"),
}


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).count() == 0


def test_approx_buyers_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT p_brand, coalesce(month, 'all'), count(DISTINCT o_custkey)
        FROM (SELECT *, strftime(o_orderdate, '%Y-%m') AS month FROM src_orders
              WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL)
        JOIN src_lineitem ON l_orderkey = o_orderkey JOIN src_products ON p_partkey = l_partkey
        GROUP BY p_brand, ROLLUP (month)"""
    exact = {
        (brand, period): buyers
        for brand, period, buyers in fetch_sql_rows(sql, data_dir)
    }
    rows = estimates.approx_buyers(spark, data_dir).collect()
    assert {(brand, period): buyers for brand, period, buyers in rows} == pytest.approx(
        exact, rel=0.05, abs=2
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (
            estimates.approx_value_quantiles,
            f"SELECT c_mktsegment, net FROM ({spend_sql()}) JOIN src_customers USING (c_custkey)",
        ),
        (
            estimates.approx_gap_quantiles,
            f"SELECT year(o_orderdate), interval_days FROM ({ORDER_INTERVALS_SQL})",
        ),
    ],
    ids=["values", "gaps"],
)
def test_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, query, sql
):
    groups = defaultdict(list)
    for group, value in fetch_sql_rows(sql, data_dir):
        if value is not None:
            groups[group].append(float(value))
    rows = query(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (group, pct, len(values))
            for group, values in groups.items()
            for pct in PERCENTS
        ],
    )
    for group, pct, size, estimate in rows:
        ranks = np.flatnonzero(np.sort(groups[group]) == estimate) + 1
        assert np.abs(ranks - size * pct / 100).min() <= 0.005 * size + 1


def test_heavy_hitters_are_products_with_at_least_one_percent_of_line_items(
    spark, data_dir
):
    sql = """
        SELECT year(l_shipdate) AS year, l_partkey, count(*) AS lines,
               sum(lines) OVER (PARTITION BY year) AS total
        FROM src_lineitem WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL
        GROUP BY year, l_partkey QUALIFY lines * 100 >= total"""
    assert_same_rows(
        estimates.approx_heavy_products(spark, data_dir), fetch_sql_rows(sql, data_dir)
    )


def assert_tight_clusters(points, labels, num_clusters, max_inertia_ratio):
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    inertia = distances[np.arange(len(points)), labels].sum()
    assert inertia <= max_inertia_ratio * ((points - points.mean(axis=0)) ** 2).sum()


def test_customer_clusters_are_tight_and_match_saved_model(spark, sample, tmp_path):
    sources = Sources.in_folder(spark, sample)
    path = str(tmp_path / "model")
    result = to_pandas(
        cluster_customers(sources.orders, sources.lines, sources.customers, path)
    )
    points = result[["z_gap", "z_orders", "z_value"]].to_numpy()
    assert_tight_clusters(points, result.cluster_id.to_numpy(), 5, 0.45)
    distances = (
        (points[:, None] - np.array(Clusters.load(spark, path).centres)) ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == result.cluster_id).all()


def test_customers_are_clustered_on_standardized_log_features(spark, awkward):
    features = [
        f"ln(1 + greatest({measure}, 0))" for measure in ("gap", "orders", "net")
    ]
    sql = f"""
        SELECT c_custkey,
               {", ".join(f"({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER ()" for x in features)}
        FROM (SELECT o_custkey AS c_custkey, avg(interval_days) AS gap, count(*) AS orders
              FROM ({ORDER_INTERVALS_SQL}) GROUP BY ALL)
        JOIN src_customers USING (c_custkey) LEFT JOIN ({spend_sql()}) USING (c_custkey)
        WHERE gap IS NOT NULL"""
    result = estimates.customer_clusters(spark, awkward)
    assert_same_rows(result.drop("cluster_id"), fetch_sql_rows(sql, awkward))


def test_season_clusters_are_tight(spark, data_root):
    result = to_pandas(
        estimates.demand_season_clusters(spark, str(data_root / "sf0.1"))
    )
    points = np.stack(result.month_shares)
    assert points.sum(axis=1) == pytest.approx(1)
    assert_tight_clusters(points, result.cluster_id.to_numpy(), 6, 0.60)


def test_month_shares_use_only_calendar_days_with_positive_demand(
    spark, awkward, tmp_path
):
    shares = [
        f"coalesce(sum(qty) FILTER (month(day) = {m}), 0) / sum(qty)"
        for m in range(1, 13)
    ]
    sql = f"""
        SELECT l_partkey, {", ".join(shares)}
        FROM (SELECT l_partkey, l_shipdate AS day, sum(l_quantity) AS qty
              FROM src_lineitem JOIN src_products ON p_partkey = l_partkey GROUP BY ALL)
        WHERE qty > 0 AND day >= (SELECT min(o_orderdate) FROM src_orders)
                      AND day <= (SELECT max(o_orderdate) FROM src_orders)
        GROUP BY l_partkey HAVING count(*) >= 9"""
    orders, lines, products = Sources.in_folder(spark, awkward).for_demand()
    calendar = Calendar.of_orders(orders)
    path = str(tmp_path / "model")
    rows = cluster_seasons(lines, products, calendar, path, min_demand_days=9).collect()
    assert_same_rows(
        [(row.partkey, *row.month_shares) for row in rows], fetch_sql_rows(sql, awkward)
    )
    centroids = np.array(Clusters.load(spark, path).centres)
    nearest = [
        ((centroids - row.month_shares) ** 2).sum(axis=1).argmin() for row in rows
    ]
    assert rows and nearest == [row.cluster_id for row in rows]


def test_repeat_purchase_model_meets_auc_and_brier_thresholds(spark, sample):
    result = to_pandas(estimates.repeat_purchase_model(spark, sample))
    ordered_again = result.ordered_again
    avg_negatives_outranked = (
        result.probability.rank()[ordered_again].mean() - (ordered_again.sum() + 1) / 2
    )
    assert avg_negatives_outranked / (~ordered_again).sum() >= 0.83
    assert (
        (result.probability - ordered_again) ** 2
    ).mean() <= 0.75 * ordered_again.var(ddof=0)


def test_future_value_model_beats_zero_baseline(spark, sample):
    result = to_pandas(estimates.future_value_model(spark, sample))
    predicted = result.predicted_value
    actual = result.actual_value
    assert (predicted >= 0).all()
    assert (predicted - actual).abs().mean() < actual.abs().mean()
    assert predicted.rank().corr(actual.rank()) >= 0.55


def test_demand_forecast_beats_prior_year_mean_baseline(spark, sample):
    sql = """
        SELECT l_partkey, sum(l_quantity) / 12 FROM src_lineitem
        WHERE l_shipdate BETWEEN '1993-10-01' AND '1994-09-30' GROUP BY ALL"""
    result = to_pandas(estimates.demand_forecast_model(spark, sample))
    baseline = (
        result.partkey.map(dict(fetch_sql_rows(sql, sample))).astype(float).fillna(0)
    )
    error = (result.forecast_qty - result.actual_qty).abs().sum()
    assert error < (baseline - result.actual_qty).abs().sum()


_IN_OUTCOME_WINDOW_SQL = "o_orderdate BETWEEN '1994-07-01' AND '1994-12-27'"
_EXISTING_CUSTOMER_SQL = "o_custkey IS NOT NULL AND min(o_orderdate) < '1994-07-01'"
OUTCOMES_SQL = {
    "repeat_purchase_model": f"""
        SELECT o_custkey, bool_or({_IN_OUTCOME_WINDOW_SQL}) FROM src_orders GROUP BY ALL HAVING {_EXISTING_CUSTOMER_SQL}""",
    "future_value_model": f"""
        SELECT o_custkey, coalesce(sum({NET_AMOUNT_EXPR}) FILTER ({_IN_OUTCOME_WINDOW_SQL}), 0)::DOUBLE
        FROM src_orders JOIN src_customers ON c_custkey = o_custkey
        LEFT JOIN src_lineitem ON l_orderkey = o_orderkey GROUP BY ALL HAVING {_EXISTING_CUSTOMER_SQL}""",
    "demand_forecast_model": """
        SELECT p_partkey, month, coalesce(sum(l_quantity), 0)::DOUBLE
        FROM (SELECT *, unnest(['1994-10-01', '1994-11-01', '1994-12-01']::DATE[]) AS month
              FROM src_products)
        LEFT JOIN src_lineitem ON l_partkey = p_partkey AND date_trunc('month', l_shipdate) = month
        GROUP BY ALL""",
}


@pytest.mark.parametrize("name", PREDICTIONS)
def test_outcomes_are_exact_and_do_not_leak_into_predictions(spark, tmp_path, name):
    prediction_col, source, date_col = PREDICTIONS[name]
    cutoff = (
        estimates.DEMAND_CUTOFF
        if source == "src_lineitem"
        else estimates.CUSTOMER_CUTOFF
    )
    tables = generate_edge_case_tables(days=1100)
    pre_cutoff_rows = [
        row for row in tables[source] if row[date_col] and row[date_col] < cutoff
    ]
    full_dir = write_data_folder(tmp_path / "whole", tables)
    pre_cutoff_dir = write_data_folder(
        tmp_path / "past", tables | {source: pre_cutoff_rows}
    )
    result, pre_cutoff_result = [
        getattr(estimates, name)(spark, path) for path in (full_dir, pre_cutoff_dir)
    ]

    assert_same_rows(
        result.drop(prediction_col), fetch_sql_rows(OUTCOMES_SQL[name], full_dir)
    )
    assert np.isfinite(to_pandas(result)[prediction_col]).all()
    assert_same_rows(
        result.drop(result.columns[-1]), pre_cutoff_result.drop(result.columns[-1])
    )


def log_likelihood(histories, r, alpha, a, b):
    """Compute the BG/NBD mean log-likelihood using the formula from the paper."""
    log_gamma = np.vectorize(math.lgamma)
    x = histories.repeat_days
    recency = histories.active_days
    age = histories.age_days
    common_term = log_gamma(r + x) - log_gamma(r) + r * np.log(alpha)
    common_term += (
        log_gamma(a + b) + log_gamma(b + x) - log_gamma(b) - log_gamma(a + b + x)
    )
    dropout_term = np.log(a / (b + np.maximum(x - 1, 0))) - (r + x) * np.log(
        alpha + recency
    )
    timing_term = np.logaddexp(
        -(r + x) * np.log(alpha + age), np.where(x > 0, dropout_term, -np.inf)
    )
    return (common_term + timing_term).mean()


def test_dropout_model_reaches_local_likelihood_maximum(spark, data_dir):
    result = to_pandas(estimates.purchase_dropout_model(spark, data_dir))
    fitted_params = (
        result[["r", "alpha", "a", "b"]].drop_duplicates().to_numpy().reshape(4)
    )
    perturbations = (
        np.random.default_rng(0).normal(size=(60, 4))
        * np.repeat([0.01, 0.1, 1], 20)[:, None]
    )
    perturbed_scores = [
        log_likelihood(result, *fitted_params * np.exp(delta))
        for delta in perturbations
    ]
    assert max(perturbed_scores) <= log_likelihood(result, *fitted_params) + 1e-4

    r, alpha, a, b = fitted_params
    x = result.repeat_days
    inactivity_ratio = (alpha + result.age_days) / (alpha + result.active_days)
    expected_p_alive = (1 / (1 + a / (b + x - 1) * inactivity_ratio ** (r + x))).where(
        x > 0, 1
    )
    pd.testing.assert_series_equal(
        result.p_alive, expected_p_alive, check_names=False, atol=1e-9
    )


def test_dropout_score_does_not_overflow_for_churned_daily_buyer(spark, tmp_path):
    start_date = date(2000, 1, 1)
    orders = [(1, start_date + timedelta(days=offset)) for offset in range(2000)] + [
        (2, date(2024, 1, 1))
    ]
    histories = purchase_histories(
        table(spark, "o_custkey INT, o_orderdate DATE", orders)
    )
    DropoutModel(1.0, 20.0, 0.5, 3.0).save(spark, str(tmp_path / "model"))
    scored = DropoutModel.load(spark, str(tmp_path / "model")).score(histories)
    assert_same_rows(scored.select("o_custkey", "p_alive"), [(1, 0.0), (2, 1.0)])


def test_predicted_value_is_independent_of_other_scored_customers(
    spark, sample, tmp_path
):
    orders, lines, customers = Sources.in_folder(spark, sample).for_customers()
    model_args = estimates.CUSTOMER_CUTOFF, str(tmp_path / "model")
    purchases.fit_value_model(orders, lines, customers, *model_args)
    all_scores = purchases.score_value_model(
        orders, lines, customers, *model_args
    ).collect()
    single_customer = customers.where(customers.c_custkey == all_scores[0].c_custkey)
    assert_same_rows(
        purchases.score_value_model(orders, lines, single_customer, *model_args),
        all_scores[:1],
    )


def test_fit_logs_non_convergence_at_iteration_limit(spark, awkward, caplog):
    orders, lines, products = Sources.in_folder(spark, awkward).for_demand()
    DropoutModel.fit(purchase_histories(orders), passes=1)
    Clusters.fit(orders, [orders.o_orderkey.cast("double")], 3, passes=1)
    MonthlyDemandModel.fit(
        monthly_sales(lines, products), estimates.DEMAND_CUTOFF, passes=1
    )
    assert caplog.text.count("not converged after 1 passes") == 3


def test_seasonality_is_broadcast_when_sales_exceed_broadcast_threshold(
    spark, data_root
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    _, lines, products = Sources.in_folder(
        session, str(data_root / "sf0.1")
    ).for_demand()
    model = MonthlyDemandModel([0.25] * 4, 3)
    sales = monthly_sales(lines, products)
    plan = get_physical_plan(
        model.forecast(sales, products, estimates.DEMAND_CUTOFF)
    ).splitlines()
    (join,) = [node for node in plan if "Join" in node and "season_family" in node]
    assert "BroadcastHashJoin" in join
