"""Tests for batch job reruns, out-of-order loads, and recovery after interruptions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfpulse.functions.dates import instant
from shelfpulse.functions.numbers import as_double
from shelfpulse.jobs import bronze, curation, gold, incremental, views
from shelfpulse.jobs.customer_state import CustomerState
from shelfpulse.jobs.demand_state import DemandState
from shelfpulse.jobs.medallion import run_medallion
from shelfpulse.jobs.restatement import SalesRestatement
from shelfpulse.operators.quality import DataQualityError
from shelfpulse.plans import customers_sql, demand_sql, warehouse_sql
from shelfpulse.plans.warehouse import FINAL_RUN
from shelfpulse.sources.intake import IncrementalSource
from shelfpulse.sources.scratch import generate_unique_name
from shelfpulse.sources.swap import rewrite_table
from shelfpulse.sources.tables import TPCH, WHOLESALE, Sources
from shelfpulse.sources.versioned import VersionedTable
from tests.datasets import generate_edge_case_tables, write_parquet_file
from tests.support import assert_matches_sql, assert_same_rows, fetch_sql_rows

VERSION_COLUMNS = ("_start_ts", "_end_ts", "is_current")
NEWEST_LINES_SQL = """
    FROM src_lineitem
    QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY loaded_at DESC) = 1"""


@pytest.fixture
def sources(spark, awkward):
    return Sources.in_folder(spark, awkward)


def test_ingest_overwrites_table_with_exact_copy_of_source(spark, sources, tmp_path):
    database = generate_unique_name("bronze")
    bronze.ingest_tables(spark, {"lines": sources.orders}, database, str(tmp_path))
    bronze.ingest_tables(spark, {"lines": sources.lines}, database, str(tmp_path))
    bronze_df = spark.table(f"{database}.lines")
    assert bronze_df.dtypes == sources.lines.dtypes
    assert_same_rows(bronze_df, sources.lines)


def test_line_upsert_resumes_after_interruption(
    spark, awkward, sources, tmp_path, stop_at_commit
):
    with stop_at_commit(2):
        bronze.upsert_line_loads(sources.lines, VersionedTable(spark, tmp_path), 20)
    table = VersionedTable(spark, tmp_path)
    assert len(bronze.get_applied_loads(table)) == 20
    bronze.upsert_line_loads(sources.lines, table, 20)
    assert_matches_sql(table.read(), NEWEST_LINES_SQL, awkward)

    final_version = table.version()
    bronze.upsert_line_loads(sources.lines, table)
    assert table.version() == final_version


def test_out_of_order_load_does_not_overwrite_newer_records(
    spark, awkward, sources, tmp_path
):
    table = VersionedTable(spark, tmp_path)
    is_recent = F.col("loaded_at") >= instant(datetime(1993, 9, 15))
    bronze.upsert_line_loads(
        sources.lines.filter(is_recent), table, loads_per_commit=100
    )
    bronze.upsert_line_loads(sources.lines, table, loads_per_commit=100)
    assert_matches_sql(table.read(), NEWEST_LINES_SQL, awkward)


def test_equal_sized_loads_for_same_month_are_both_applied(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    line_columns = {
        "l_linenumber": F.lit(1),
        "loaded_at": instant(datetime(1994, 3, 5)),
    }
    for start_key in (0, 100):
        keys_df = spark.range(start_key, start_key + 100).toDF("l_orderkey")
        bronze.upsert_line_loads(keys_df.withColumns(line_columns), table)
    assert table.read().count() == 200


def test_writes_one_file_per_small_monthly_partition(
    spark, sources, tmp_path, without_broadcasts
):
    table = VersionedTable(spark, tmp_path)
    bronze.upsert_line_loads(sources.lines, table, loads_per_commit=100)
    assert len(table.read().inputFiles()) == len(table.version().slices())


@pytest.mark.parametrize("commits", [2, 5, 6])
def test_interrupted_medallion_run_completes_on_restart(
    spark, awkward, sources, tmp_path, stop_at_commit, commits
):
    database = generate_unique_name("warehouse")
    with stop_at_commit(commits):
        run_medallion(spark, sources, database, FINAL_RUN, str(tmp_path))
    report_df = run_medallion(spark, sources, database, FINAL_RUN, str(tmp_path))
    assert_matches_sql(report_df, warehouse_sql.MEDALLION_RUN_SQL, awkward)


def test_medallion_run_merges_into_history_after_catalog_loss(
    spark, awkward, sources, tmp_path
):
    first_run_ts = datetime(1994, 1, 1)
    run_medallion(
        spark,
        sources.loaded(before=first_run_ts),
        generate_unique_name("w"),
        first_run_ts,
        str(tmp_path),
    )
    database = generate_unique_name("w")
    run_medallion(spark, sources, database, FINAL_RUN, str(tmp_path))
    expected_sql_by_table = {
        curation.PRODUCT_HISTORY: demand_sql.PRODUCT_DEMAND_SQL,
        curation.CUSTOMER_HISTORY: customers_sql.CUSTOMER_METRICS_SQL,
    }
    for table_name, sql in expected_sql_by_table.items():
        history_df = spark.table(f"{database}_silver.{table_name}")
        assert history_df.filter("NOT is_current").count() > 0
        assert_matches_sql(
            history_df.filter("is_current").drop(*VERSION_COLUMNS), sql, awkward
        )


def test_medallion_run_reads_tpch_tables_from_catalog(spark, awkward, database):
    bronze.ingest_tables(
        spark, Sources.in_folder(spark, awkward, TPCH).tables(), database
    )
    target_db = generate_unique_name("tpch")
    run_medallion(
        spark, Sources.in_database(spark, database, TPCH), target_db, FINAL_RUN
    )
    actual_df = spark.table(f"{target_db}_silver.{curation.CUSTOMER_HISTORY}").drop(
        *VERSION_COLUMNS
    )
    assert_matches_sql(actual_df, customers_sql.TPCH_CUSTOMER_METRICS_SQL, awkward)


def test_duplicate_product_key_fails_load(spark, sources, database):
    tables = sources.tables() | {
        sources.names.products: sources.products.union(sources.products)
    }
    history = curation.product_history(spark, database)
    with pytest.raises(DataQualityError, match="unique"):
        curation.curate_products(Sources.of(spark, tables), history, FINAL_RUN)
    assert not history.exists()


INCREMENTAL_REFRESHES = {
    "demand": (DemandState, incremental.refresh_demand, DemandState.demand),
    "customers": (CustomerState, incremental.refresh_customers, CustomerState.metrics),
}
FULL_REFRESH_SQL = {
    "demand": demand_sql.PRODUCT_DEMAND_SQL,
    "customers": customers_sql.CUSTOMER_METRICS_SQL,
}


def deliver(spark, base_dir, file_index):
    """Write one of two files per source table. Both span all load times and add a far-future one."""
    for table_name in WHOLESALE:
        rows = generate_edge_case_tables()[table_name][file_index::2]
        if table_name in (WHOLESALE.products, WHOLESALE.customers):
            rows[0]["loaded_at"] = datetime.max
        write_parquet_file(
            base_dir / "in box" / f"{table_name}.parquet" / f"{file_index}.parquet",
            table_name,
            rows,
        )
    return Sources.in_folder(spark, str(base_dir / "in box"))


def corrupt_delivered_files(base_dir, file_index):
    """Overwrite delivered files with zeros so that a job fails if it rereads them."""
    for file_path in (base_dir / "in box").rglob(f"{file_index}.parquet"):
        file_path.write_bytes(bytes(file_path.stat().st_size))


@pytest.mark.parametrize(
    ("job", "commits"), [("demand", 3), ("customers", 2), ("customers", 4)]
)
def test_incremental_refresh_matches_full_refresh_without_rereading_files(
    spark, awkward, tmp_path, stop_at_commit, job, commits
):
    state_cls, refresh, get_result = INCREMENTAL_REFRESHES[job]
    state_dir = str(tmp_path / "state")
    refresh(state_cls(spark, state_dir), deliver(spark, tmp_path, 1))
    corrupt_delivered_files(tmp_path, 1)

    sources = deliver(spark, tmp_path, 0)
    with stop_at_commit(commits):
        refresh(state_cls(spark, state_dir), sources, until=datetime(1994, 2, 1))
    for _ in range(2):
        state = state_cls(spark, state_dir)
        refresh(state, sources)
        assert_matches_sql(get_result(state), FULL_REFRESH_SQL[job], awkward)
    assert state.last_batch == 2


def test_incremental_source_rejects_modified_files_but_can_allow_expired_files(
    spark, tmp_path
):
    table_name = WHOLESALE.products
    table_dir = tmp_path / "src_products.parquet"

    def write_and_ingest(last_batch_id, file_name, keys, allow_expired=False):
        write_parquet_file(
            table_dir / file_name, table_name, [{"p_partkey": key} for key in keys]
        )
        sources = Sources.in_folder(spark, str(tmp_path))
        checkpoint_dir = str(tmp_path / "intake")
        ((_, batch),) = IncrementalSource(
            sources, {table_name: ["p_partkey"]}, checkpoint_dir, allow_expired
        ).batches(last_batch_id)
        return [row.p_partkey for row in batch[table_name].collect()]

    assert write_and_ingest(None, "old 100%.parquet", [1]) == [1]
    with pytest.raises(ValueError, match="changed or gone"):
        write_and_ingest(0, "old 100%.parquet", [1, 2, 3], allow_expired=True)
    (table_dir / "old 100%.parquet").unlink()
    with pytest.raises(ValueError, match="changed or gone"):
        write_and_ingest(0, "new.parquet", [4])
    assert write_and_ingest(0, "new.parquet", [4], allow_expired=True) == [4]


def test_incremental_refresh_reads_catalog_appends_but_rejects_derived_dataframes(
    spark, awkward, sources, database, tmp_path
):
    state = DemandState(spark, str(tmp_path))
    cutoff = datetime(1993, 6, 1)
    with pytest.raises(ValueError, match="whole stored tables"):
        incremental.refresh_demand(state, sources.loaded(before=cutoff))
    for batch in (sources.loaded(since=cutoff), sources.loaded(before=cutoff)):
        for table_name, df in batch.tables().items():
            df.write.saveAsTable(f"{database}.{table_name}", mode="append")
        incremental.refresh_demand(state, Sources.in_database(spark, database))
    assert_matches_sql(state.demand(), FULL_REFRESH_SQL["demand"], awkward)


def test_published_views_reflect_new_source_files_in_another_session(
    spark, awkward, database, tmp_path
):
    versions = generate_edge_case_tables()["customer_versions"]
    write_parquet_file(
        tmp_path / "in box" / "customer_versions.parquet", "customer_versions", versions
    )
    views.publish_views(deliver(spark, tmp_path, 1), database)
    deliver(spark, tmp_path, 0)
    expected_sql_by_view = {
        "product_demand": FULL_REFRESH_SQL["demand"],
        "customer_metrics": FULL_REFRESH_SQL["customers"],
        "current_customers": "FROM customer_versions WHERE is_current",
    }
    for view_name, sql in expected_sql_by_view.items():
        assert_matches_sql(
            spark.newSession().table(f"{database}.{view_name}"), sql, awkward
        )


def test_star_schema_has_stable_keys_and_rejects_orphaned_foreign_keys(
    spark, sources, database
):
    def load_and_collect_facts():
        gold.load_star_schema(sources, database)
        return spark.table(f"{database}.{gold.FACT_TABLE}").collect()

    assert_same_rows(load_and_collect_facts(), load_and_collect_facts())
    rewrite_table(
        spark, f"{database}.dim_product", lambda df: df.filter("partkey IS NOT NULL")
    )
    with pytest.raises(DataQualityError, match="dim_product lacks"):
        gold.validate_star_schema(spark, database)


@pytest.mark.parametrize("commits", [3, 4])
def test_interrupted_restatement_applies_each_load_exactly_once(
    spark, awkward, sources, tmp_path, stop_at_commit, commits
):
    SalesRestatement(spark, str(tmp_path)).refresh(sources, until=datetime(1993, 1, 1))
    with stop_at_commit(commits):
        SalesRestatement(spark, str(tmp_path)).refresh(
            sources, until=datetime(1994, 2, 1)
        )
    restatement = SalesRestatement(spark, str(tmp_path))
    restatement.refresh(sources)
    measure_columns = ("qty", "net", "qty_change", "net_change")
    adjustments_df = restatement.adjustments().withColumns(
        {name: as_double(name) for name in measure_columns}
    )
    assert_matches_sql(adjustments_df, warehouse_sql.SALES_RESTATEMENT_SQL, awkward)


def test_late_arriving_lines_append_adjustments_and_preserve_published_ones(
    spark, awkward, tmp_path
):
    restatement = SalesRestatement(spark, str(tmp_path / "state"))
    restatement.refresh(deliver(spark, tmp_path, 1))
    published_df = restatement.adjustments()
    corrupt_delivered_files(tmp_path, 1)
    restatement.refresh(deliver(spark, tmp_path, 0))
    assert published_df.exceptAll(restatement.adjustments()).isEmpty()
    expected_sql = f"""
        SELECT l_partkey, date_trunc('month', l_shipdate)::DATE, count(*),
               coalesce(sum(l_quantity), 0), coalesce(sum(l_extendedprice * (1 - l_discount)), 0)
        FROM ({NEWEST_LINES_SQL}) GROUP BY ALL"""
    assert_same_rows(
        restatement.totals().filter("line_count > 0"),
        fetch_sql_rows(expected_sql, awkward),
    )
