"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from shelfpulse.cli import main
from shelfpulse.plans import history_sql, warehouse_sql
from shelfpulse.plans.customers_sql import CUSTOMER_CADENCE_SQL
from shelfpulse.plans.index import all_queries
from shelfpulse.plans.streams_sql import STREAM_CUSTOMER_CADENCE_SQL
from shelfpulse.sources.scratch import generate_unique_name
from shelfpulse.sources.versioned import VersionedTable
from shelfpulse.streaming.customers import CadenceJob
from tests.support import assert_matches_sql, assert_same_rows, fetch_sql_rows

CUSTOMER_COLUMN_ARGS = (
    "--keys c_custkey --compare c_name c_address c_acctbal c_mktsegment".split()
)
CUSTOM_VERSION_COLUMN_ARGS = (
    "--start-column valid_from --end-column valid_to --current-column is_active".split()
)


@pytest.fixture
def foreign_history(spark, awkward, database):
    column_mapping = {
        "_start_ts": "valid_from",
        "_end_ts": "valid_to",
        "is_current": "is_active",
    }
    versions = spark.read.parquet(f"{awkward}/customer_versions.parquet")
    versions.withColumnsRenamed(column_mapping).write.saveAsTable(f"{database}.foreign")
    return f"{database}.foreign"


def test_list_describes_every_query(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert dict(entries) == {
        name: query.__doc__ for name, query in all_queries().items()
    }


def test_query_writes_all_rows(spark, awkward, tmp_path):
    output_path = str(tmp_path / "cadence")
    main(["query", "customer_cadence", "--source", awkward, "--output", output_path])
    assert_matches_sql(spark.read.parquet(output_path), CUSTOMER_CADENCE_SQL, awkward)


def test_run_loads_both_scd_tables(spark, awkward, tmp_path, capsys):
    database = generate_unique_name("cli")
    target_args = [
        "--database",
        database,
        "--location",
        str(tmp_path),
        "--run-time",
        "1995-04-01",
    ]
    main(["run", "--source", awkward, *target_args, "--mode", "close_only"])
    assert "customer_metrics_scd" in capsys.readouterr().out
    assert spark.table(f"{database}_silver.product_demand_scd").count() == 16


def test_run_resumes_after_backfill(spark, awkward, tmp_path, capsys):
    database = generate_unique_name("cli")
    common_args = [
        "--source",
        awkward,
        "--database",
        database,
        "--location",
        str(tmp_path),
    ]
    main(
        [
            "backfill",
            "demand",
            *common_args,
            "--run-times",
            "1993-01-01",
            "1994-01-01",
            "1995-01-01",
        ]
    )
    assert "applied 3 runs" in capsys.readouterr().out
    main(["run", *common_args, "--run-time", "1995-04-01"])
    history = spark.table(f"{database}_silver.product_demand_scd")
    assert_matches_sql(history, warehouse_sql.PRODUCT_DEMAND_HISTORY_SQL, awkward)


def test_failing_model_test_sets_exit_status(spark, awkward, capsys):
    main(["test", "--source", awkward, "--models", "product_demand"])
    assert capsys.readouterr().out.count("passed") == 2
    with pytest.raises(SystemExit, match="1"):
        main(["test", "--source", awkward, "--models", "current_customers"])
    assert capsys.readouterr().out.count("failures") == 2


def test_upsert_keeps_one_row_per_line_item(spark, awkward, tmp_path):
    main(["upsert", "--source", awkward, "--folder", str(tmp_path)])
    keys = VersionedTable(spark, tmp_path).read().select("l_orderkey", "l_linenumber")
    assert_matches_sql(
        keys, "SELECT DISTINCT l_orderkey, l_linenumber FROM src_lineitem", awkward
    )


@pytest.mark.parametrize(
    ("job", "label"), [("demand", "Lumpy"), ("customers", ">180 days")]
)
def test_refresh_reports_labels(spark, awkward, tmp_path, capsys, job, label):
    main(["refresh", job, "--source", awkward, "--folder", str(tmp_path)])
    assert label in capsys.readouterr().out


def test_merge_applies_each_extract_once(spark, awkward, database, tmp_path, capsys):
    column_args = [
        "--keys",
        "ps_partkey",
        "ps_suppkey",
        "--compare",
        "ps_availqty",
        "ps_supplycost",
    ]
    target_args = ["--table", f"{database}.offers", "--folder", str(tmp_path)]
    for count in (4, 0):
        main(
            [
                "merge",
                "--extracts",
                f"{awkward}/supply_extracts.parquet",
                *column_args,
                *target_args,
            ]
        )
        assert f"merged {count} extracts" in capsys.readouterr().out
    expected = fetch_sql_rows(history_sql.SCD2_COMPOSITE_KEY_SQL, awkward)
    assert_same_rows(spark.table(f"{database}.offers"), expected)


def test_merge_starts_from_seed_table(
    spark, awkward, database, foreign_history, tmp_path
):
    target_args = [
        "--table",
        f"{database}.own",
        "--folder",
        str(tmp_path),
        "--seed",
        foreign_history,
    ]
    extracts_path = f"{awkward}/customer_extracts.parquet"
    main(
        [
            "merge",
            "--extracts",
            extracts_path,
            *target_args,
            *CUSTOMER_COLUMN_ARGS,
            *CUSTOM_VERSION_COLUMN_ARGS,
        ]
    )
    assert_same_rows(
        spark.table(f"{database}.own"),
        fetch_sql_rows(history_sql.SCD2_FULL_SQL, awkward),
    )


def test_merge_into_updates_externally_created_table_idempotently(
    spark, awkward, foreign_history
):
    target_args = [
        "--table",
        foreign_history,
        "--run-time",
        "1995-04-01",
        "--mode",
        "close_only",
    ]
    source_path = f"{awkward}/customer_extracts.parquet"
    for _ in range(2):
        main(
            [
                "merge-into",
                "--source",
                source_path,
                *target_args,
                *CUSTOMER_COLUMN_ARGS,
                *CUSTOM_VERSION_COLUMN_ARGS,
            ]
        )
        assert_matches_sql(
            spark.table(foreign_history), history_sql.HISTORY_TAKEOVER_SQL, awkward
        )


def test_rebuild_tracks_fewer_columns(spark, awkward, database, tmp_path):
    table = f"{database}.customers"
    path = str(tmp_path / "history")
    spark.read.parquet(f"{awkward}/customer_versions.parquet").write.saveAsTable(
        table, path=path
    )
    target_args = [
        "--table",
        table,
        "--path",
        path,
        "--quarantine",
        str(tmp_path / "quarantine"),
    ]
    main(["rebuild", *target_args, "--keys", "c_custkey", "--compare", "c_mktsegment"])
    assert_matches_sql(spark.table(table), history_sql.HISTORY_REBUILD_SQL, awkward)


def test_star_and_restate_report_written_outputs(
    spark, awkward, database, tmp_path, capsys
):
    main(["star", "--source", awkward, "--database", database])
    main(
        [
            "restate",
            "--source",
            awkward,
            "--folder",
            str(tmp_path),
            "--until",
            "1993-01-01",
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        "fact_sales" in stdout and "1992-12-01" in stdout and "1993-01-01" not in stdout
    )


def test_stream_resumes_from_existing_directory(spark, awkward, tmp_path):
    for _ in range(2):
        main(["stream", "cadence", "--source", awkward, "--folder", str(tmp_path)])
    assert_matches_sql(
        CadenceJob(spark, str(tmp_path)).read(), STREAM_CUSTOMER_CADENCE_SQL, awkward
    )


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--source", "anywhere"])
