"""Test CLI output and exit codes."""

import pytest

from runrate import model
from runrate.catalog import all_queries
from runrate.cli import WAREHOUSE_SETTING, main
from tests.support import example
from tests.support.records import (
    customer,
    plan,
    state,
    subscription,
    write_csv,
    write_file,
)


@pytest.fixture
def run(spark, warehouse, capsys):
    """Provide a function that runs a command against the test warehouse and returns its exit code and output."""
    session = spark.newSession()
    session.conf.set(WAREHOUSE_SETTING, warehouse.location)

    def run_command(*arguments):
        return main([str(argument) for argument in arguments], session), "".join(
            capsys.readouterr()
        )

    return run_command


def extract_options(directory, billing_records=example.BILLING):
    return [
        f"--{name}={path}"
        for name, path in example.write_extracts(directory, billing_records).items()
    ]


def test_failed_check_prints_failing_rows_and_exits_with_1(run, tmp_path):
    exit_code, output = run(
        "star",
        *extract_options(tmp_path, [example.BILLING[0] | {"billing_cycle": "weekly"}]),
    )
    assert exit_code == 1
    assert '"billing_cycle":"weekly"' in output
    assert "15 checks passed, 1 failed" in output


def test_valid_landed_files_exit_with_0(run, tmp_path):
    (tmp_path / "landed").mkdir()
    write_csv(tmp_path / "landed" / "shop.csv", example.BILLING)
    exit_code, output = run("files", tmp_path / "landed")
    assert exit_code == 0
    assert "7 checks passed, 0 failed" in output


def test_published_star_schema_supports_period_filter_and_sql_queries(run, tmp_path):
    assert run("publish", *extract_options(tmp_path))[0] == 0
    _, output = run(
        "show",
        "core",
        "fct_subscription_events",
        "--period",
        "2023-01-01",
        "2023-12-31",
    )
    assert "sub_007_new" in output
    assert "sub_001_new" not in output
    assert "5548.00" in run("sql", "SELECT sum(total_arr_usd) FROM mart_arr")[1]
    assert "2388.00" in run("sql", "SELECT * FROM mart.mart_arr")[1]


def test_customer_and_billing_updates_apply_to_seeded_star_schema(run, tmp_path):
    customers_csv = write_csv(
        tmp_path / "moved.csv", [customer("cus_A7", country_code="FR")]
    )
    billing_csv = write_csv(
        tmp_path / "added.csv",
        [subscription(customer_id="cus_A7", billing_cycle="annual")],
    )
    assert run("update", "customers", customers_csv)[0] == 2
    assert run("seed", *extract_options(tmp_path))[0] == 0
    assert "removed" in run("update", "customers", customers_csv)[1]
    assert "added" in run("update", "billing", billing_csv, "--splittable")[1]
    assert (
        "2508.00"
        in run(
            "sql", "SELECT sum(total_arr_usd) FROM mart_arr WHERE country_code = 'FR'"
        )[1]
    )


def test_stored_star_schema_is_validated_after_update_and_on_demand(
    run, warehouse, tmp_path
):
    assert run("check")[0] == 2
    assert run("seed", *extract_options(tmp_path))[0] == 0
    fact_table = warehouse.declared(model.FCT_EVENTS)
    # Deliberately corrupt the stored fact table.
    fact_table.replace(
        fact_table.read().replace("cus_A7", "nobody"), fact_table.current().partitions()
    )
    exit_code, output = run("check")
    assert exit_code == 1
    assert "check 13 FAILED on 1" in output
    exit_code, output = run(
        "update",
        "plans",
        write_csv(tmp_path / "bare.csv", [plan("plan_pro", plan_tier="")]),
    )
    assert exit_code == 1
    assert "14 checks passed, 2 failed" in output


def test_csv_files_are_streamed_into_dimension_on_arrival(run, tmp_path):
    (tmp_path / "landed").mkdir()
    for day, price in (("02", "41.00"), ("01", "42.00"), ("03", "43.00")):
        record = subscription(
            monthly_price_usd=price, updated_at=f"2024-02-{day} 00:00:00"
        )
        write_csv(tmp_path / "landed" / f"{day}.csv", [record])
        assert (price in run("stream", "csv_to_dimension", tmp_path / "landed")[1]) == (
            day != "01"
        )


def test_vault_load_can_run_step_by_step(run, tmp_path):
    write_file(
        tmp_path / "feed",
        "billing_feed",
        [state(billing_cycle="annual", annual_price_usd=1188.0)],
    )
    assert run("vault", "--step", "raw", "--delivery", tmp_path / "feed")[0] == 0
    assert run("vault", "--step", "fact")[0] == 2
    assert (
        "still to run: hub, satellite, fact, mart" in run("vault", "--step", "stage")[1]
    )
    assert "1188.00" in run("vault")[1]


def test_streaming_appends_can_be_compacted(run, tmp_path):
    for key in ("a", "b"):
        write_file(tmp_path / "feed", "billing_feed", [state(key)])
    assert (
        run("stream", "satellite_append", tmp_path / "feed", "--files-per-batch", 1)[0]
        == 0
    )
    table = ("vault", "sat_subscription_status")
    assert "partitions rewritten: 1" in run("compact", *table, "--most-folders", 1)[1]
    assert len(run("show", *table, "--folders", "unused")[1].split()) == 2


def test_query_accepts_report_date_and_writes_full_result(
    run, spark, small_data, tmp_path
):
    assert (
        run(
            "query",
            "arr_at_year_end",
            small_data,
            "--report-date=2022-12-31",
            "--output",
            tmp_path / "out",
        )[0]
        == 0
    )
    assert (
        max(
            row.snapshot_date.year
            for row in spark.read.parquet(str(tmp_path / "out")).collect()
        )
        == 2022
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ("query", "mart_arr", "anywhere", "--report-date=2022-12-31"),
        ("show", "mart", "unknown"),
        ("vault", "--step", "raw"),
        ("stream", "revenue_summary", "anywhere"),
        ("files", "no/such/folder"),
    ],
)
def test_invalid_command_exits_with_2(run, arguments):
    exit_code, output = run(*arguments)
    assert exit_code == 2
    assert "error: " in output


def test_list_prints_every_job_with_description(run):
    lines = run("list")[1].splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)
    assert "One row per" in run("list", "mart_arr")[1]
