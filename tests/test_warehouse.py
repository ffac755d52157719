"""Tests for atomic table writes and shared scratch storage."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import date_add, lit, raise_error

from runrate.errors import RefusedError
from runrate.sources.literals import create_literal_df
from runrate.sources.partitioning import partition_by_month
from runrate.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialized,
    create_scratch_folder,
)
from runrate.sources.views import register_layer_views
from runrate.sources.warehouse import Load, Release
from tests.support.compare import collect_lines
from tests.support.faults import failing_publish


def days(spark, *iso_dates):
    return create_literal_df(
        spark,
        [(value and date.fromisoformat(value),) for value in iso_dates],
        "day date",
    )


@pytest.fixture
def table(warehouse):
    return warehouse.table("core", "days", partition_by_month("day"))


def test_reading_unpublished_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_create_preserves_existing_rows(spark, table):
    assert table.create("day date").read().dtypes == [("day", "date")]
    table.append(days(spark, "2024-01-01"))
    assert table.create("day date").read().count() == 1


def test_table_can_be_overwritten_from_its_own_snapshot(spark, table):
    original_df = table.replace(days(spark, "2024-01-31")).read()
    table.replace(original_df.select(date_add("day", 1).alias("day")))
    assert collect_lines(table.read()) == ["2024-02-01"]
    assert collect_lines(original_df) == ["2024-01-31"]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    old_snapshot = table.replace(
        days(spark, "2024-01-01", "2024-02-01", "2024-03-01", None)
    )
    new_snapshot = table.replace(days(spark, "2024-02-02"), {"2024-02", "2024-03"})
    assert collect_lines(new_snapshot.read()) == ["null", "2024-01-01", "2024-02-02"]
    assert new_snapshot.paths({"2024-01", "undated"}) == old_snapshot.paths(
        {"2024-01", "undated"}
    )
    assert table.unused_folders() == old_snapshot.paths({"2024-02", "2024-03"})


def test_read_period_prunes_partitions(spark, table):
    snapshot = table.replace(
        days(
            spark,
            "2024-01-31",
            "2024-02-01",
            "2024-02-02",
            "2024-03-01",
            "2024-04-01",
            None,
        )
    )
    period_df = snapshot.read_period(date(2024, 2, 2), date(2024, 3, 1))
    assert collect_lines(period_df) == ["2024-02-02", "2024-03-01"]
    assert {Path(path).parent.name for path in period_df.inputFiles()} == {
        "day_month=2024-02",
        "day_month=2024-03",
    }


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(days(spark, "2024-01-01"))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(3).select(
                raise_error("made-up failure").cast("date").alias("day")
            )
        )
    assert collect_lines(table.read()) == ["2024-01-01"]


def test_append_is_idempotent_per_load(spark, table):
    for load_id in ("1", "1", "2", "2"):
        table.append(days(spark, f"2024-01-0{load_id}"), Load("feed", load_id))
    assert collect_lines(table.read()) == ["2024-01-01", "2024-01-02"]


def test_reader_sees_commits_from_another_table_instance(spark, warehouse, table):
    reader = warehouse.table("core", "days")
    assert not reader.exists()
    table.append(days(spark, "2024-01-01"))
    table.append(days(spark, "2024-02-01"))
    assert reader.current().partitions() == {"2024-01", "2024-02"}


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse, table):
    draft = table.draft(days(spark, "2024-01-01"))
    warehouse.table("core", "days").replace(days(spark, "2024-02-02"))
    with pytest.raises(FileExistsError):
        table.publish(draft)
    assert collect_lines(table.read()) == ["2024-02-02"]


def test_append_rejects_new_columns_until_added_to_schema(spark, table):
    table.append(days(spark, "2024-01-01"))
    extended_df = days(spark, "2024-01-02").withColumn("note", lit("new"))
    with pytest.raises(RefusedError):
        table.append(extended_df)
    table.add_columns(extended_df.schema)
    version = table.current().version
    table.add_columns(extended_df.schema)
    assert table.current().version == version
    assert collect_lines(table.append(extended_df).read()) == [
        "2024-01-01 | null",
        "2024-01-02 | new",
    ]


def test_compaction_preserves_rows_and_applied_loads(spark, table):
    table.append(days(spark, "2024-01-01", "2024-02-01"), Load("feed", "1"))
    old_snapshot = table.append(days(spark, "2024-02-02"), Load("feed", "2"))
    assert table.compact() == {"2024-02"}
    assert len(table.current().folders) == 2
    assert collect_lines(table.read()) == collect_lines(old_snapshot.read())
    assert table.has_applied(Load("feed", "2"))
    assert table.compact() == set()


def test_failed_release_publishes_nothing(spark, warehouse, table):
    with pytest.raises(OSError, match="made-up"), Release(warehouse) as release:
        assert release.replace(table, days(spark, "2024-01-01")).read().count() == 1
        raise OSError("made-up failure")
    assert not table.exists()


def test_initial_release_is_atomic_across_tables(spark, warehouse, table):
    def publish_both_tables(day):
        with Release(warehouse) as release:
            release.replace(table, days(spark, day))
            release.replace(other_table, days(spark, day))

    other_table = warehouse.table("core", "other")
    with failing_publish("other"), pytest.raises(OSError, match="made-up"):
        publish_both_tables("2024-01-01")
    assert warehouse.tables_in("core") == []
    publish_both_tables("2024-02-02")
    assert (
        collect_lines(table.read())
        == collect_lines(warehouse.table("core", "other").read())
        == ["2024-02-02"]
    )


def test_sql_view_reflects_current_snapshot_and_added_columns(spark, warehouse, table):
    def refresh_and_query_view():
        register_layer_views(warehouse, "core")
        return collect_lines(spark.newSession().sql("SELECT * FROM core.days"))

    table.create("day date")
    assert refresh_and_query_view() == []
    table.replace(days(spark, "2024-01-01", "2024-02-01"))
    table.add_columns("note string")
    assert refresh_and_query_view() == ["2024-01-01 | null", "2024-02-01 | null"]
    table.replace(days(spark, "2024-02-02").withColumn("note", lit("new")), {"2024-02"})
    assert refresh_and_query_view() == ["2024-01-01 | null", "2024-02-02 | new"]


def test_intermediate_results_are_materialized_in_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    with patch.object(session.conf, "get", {CHECKPOINT_SETTING: str(tmp_path)}.get):
        with materialized(session.range(5)) as df:
            assert df.count() == 5
        assert not list(tmp_path.iterdir())
        assert all(
            str(tmp_path) in path for path in materialize(session.range(5)).inputFiles()
        )


def test_checkpoint_dir_is_required_on_cluster():
    with patch("pyspark.sql.SparkSession") as mock_spark, pytest.raises(
        RefusedError, match=CHECKPOINT_SETTING
    ):
        mock_spark.conf.get.return_value = (
            mock_spark.sparkContext.getCheckpointDir.return_value
        ) = None
        mock_spark.sparkContext.master = "yarn"
        create_scratch_folder(mock_spark)
