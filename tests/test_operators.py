"""Test the relational operators against brute-force results and under key skew."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    last,
    lead,
    lit,
    row_number,
    sort_array,
    when,
)

from runrate.operators import merge
from runrate.operators.as_of import join_as_of
from runrate.operators.balances import Span, compute_balances
from runrate.operators.components import connected_components
from runrate.operators.counted import count_by, counted_left_join, expand_copies
from runrate.operators.frames import greatest_per_key, join_before_after
from runrate.operators.joins import skew_aware_join, split_by_bloom_filter
from runrate.operators.ranking import with_cumulative_counts, quantile, with_global_rank
from runrate.operators.skew import HOT_KEY_SETTING, find_hot_keys
from runrate.operators.timeline import Timeline
from runrate.sources.literals import create_literal_df
from runrate.sources.warehouse import Load
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import largest_task_share, get_physical_plan


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with 16 shuffle partitions and no AQE or auto-broadcast, so that skew is visible."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(HOT_KEY_SETTING, "200")
    return session


def skewed(session, hot_key=0):
    """Return 6,000 rows, half of which have the hot key."""
    key = when(col("id") % 2 == 0, lit(hot_key).cast("bigint")).otherwise(
        col("id") % 400
    )
    return session.range(0, 6000, numPartitions=16).select(
        key.alias("key"), col("id").alias("value")
    )


def pairs(spark, *rows):
    return create_literal_df(spark, rows, "key string, value int")


def test_greatest_per_key_orders_nulls_lowest_and_strings_by_code_point(spark):
    rows = [
        ("a", "z", 1),
        ("a", None, 2),
        ("a", "～", 2),
        ("a", "😀", 2),
        (None, "z", None),
        (None, "a", 0),
    ]
    greatest_df = greatest_per_key(
        create_literal_df(spark, rows, "key string, text string, time int"),
        ["key"],
        ["time"],
    )
    assert collect_rows(greatest_df) == [(None, "a", 0), ("a", "😀", 2)]


def test_join_before_after_is_null_safe(spark):
    joined_df = join_before_after(
        pairs(spark, (None, 1), ("gone", 2)),
        pairs(spark, (None, 3), ("new", 4)),
        ["key"],
    )
    result_df = joined_df.select("key", col("before.value").alias("old"), "after.value")
    assert collect_rows(result_df) == [
        (None, 1, 3),
        ("gone", 2, None),
        ("new", None, 4),
    ]


def test_find_hot_keys_returns_only_keys_above_threshold(wide):
    df = skewed(wide)
    assert collect_rows(
        df.where(find_hot_keys(df, ["key"]).matches).select("key").distinct()
    ) == [(0,)]
    assert find_hot_keys(df, ["value"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(wide, how):
    left_df = skewed(wide)
    right_df = wide.range(400).select((col("id") % 300).alias("key"), "id")
    assert_same_rows(
        skew_aware_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_skew_aware_join_spreads_hot_key_across_partitions(wide, hot_key):
    left_df = skewed(wide, hot_key)
    right_df = wide.range(400).toDF("key")
    assert largest_task_share(left_df.join(right_df, "key", "left")) >= 0.5
    assert largest_task_share(skew_aware_join(left_df, right_df, ["key"])) < 0.2


@pytest.mark.parametrize(
    ("limit", "most_affected"), [("10m", 200), ("1k", 400), ("-1", 5000)]
)
def test_bloom_filter_split_has_no_false_negatives_at_any_broadcast_threshold(
    spark, limit, most_affected
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    affected_df, unaffected_df = split_by_bloom_filter(
        session.range(5000), session.range(200), ["id"]
    )
    assert_same_rows(affected_df.union(unaffected_df), session.range(5000))
    assert affected_df.where("id < 200").count() == 200
    assert affected_df.count() <= most_affected
    assert ("Broadcast" in get_physical_plan(affected_df)) == (limit != "-1")


def test_expand_copies_spreads_duplicate_id_across_partitions(wide):
    single_partition_df = wide.range(0, 400, numPartitions=1).selectExpr(
        "'same' AS id", "400L AS copies"
    )
    assert largest_task_share(expand_copies(single_partition_df)) < 0.2


def test_expanded_counted_join_matches_plain_join(spark):
    left_df = pairs(spark, ("a", 1), ("a", 1), ("b", 2), (None, 3))
    right_df = pairs(spark, ("a", 7), ("a", 7), ("a", 8), (None, 9)).toDF(
        "key", "other"
    )
    assert_same_rows(
        expand_copies(counted_left_join(left_df, right_df, ["key"])),
        left_df.join(right_df, "key", "left"),
    )


def test_expand_copies_handles_large_counts(spark):
    counts = [("a", 1), ("b", 10_000), ("c", 10_001), ("d", 123_456)]
    assert (
        collect_rows(
            count_by(
                expand_copies(
                    create_literal_df(spark, counts, "key string, copies bigint")
                ),
                "key",
            )
        )
        == counts
    )


def test_timeline_splits_hot_key_and_matches_plain_window_functions(wide):
    time = lit("2024-01-01").cast("timestamp_ntz") + col("value") * lit(
        timedelta(minutes=1)
    )
    df = skewed(wide).withColumn("time", time)
    sparse_value = when(col("value") % 1400 == 0, col("value"))
    result_df = (
        Timeline.of(df, "key", "time")
        .with_earlier("earlier", sparse_value)
        .with_ranges("number", "until")
        .frame()
    )
    window = Window.partitionBy("key").orderBy("time")
    previous_value = last(sparse_value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        result_df,
        df.select(
            "*", previous_value, row_number().over(window), lead("time").over(window)
        ),
    )
    assert largest_task_share(result_df.where(col("number") > 0)) < 0.2


def test_as_of_join_ignores_future_records(spark):
    timestamps = [
        datetime(2024, 1, 2),
        datetime(2024, 1, 2, 23, 59, 59),
        datetime(2024, 1, 5),
    ]
    history_df = create_literal_df(
        spark,
        zip("aaa", timestamps, (1, 2, 3), strict=True),
        "key string, at timestamp_ntz, n int",
    )
    lookups = [("a", date(2024, 1, day)) for day in (1, 2, 4, 5)] + [
        ("b", date(2024, 1, 5))
    ]
    df = create_literal_df(spark, lookups, "key string, day date")
    joined_df = join_as_of(df, history_df, "key", "at", day=col("day"), name="then")
    assert [matched and matched["n"] for *_, matched in collect_rows(joined_df)] == [
        None,
        2,
        2,
        3,
        None,
    ]


def test_balances_match_brute_force_sum_per_period(spark):
    rng = Random(2)
    spans = [
        (rng.choice("ab"), *rng.choices([None, *range(12)], k=2), rng.randrange(9))
        for _ in range(80)
    ]
    df = create_literal_df(spark, spans, "key string, since int, until int, amount int")
    result_df = compute_balances(
        df, ["key"], Span(col("since"), col("until"), {"amount": col("amount")}), last=9
    )
    expected = Counter()
    for key, since, until, amount in spans:
        for period in () if since is None else range(since, 10):
            expected[key, period] += amount if until is None or period < until else 0
    assert collect_rows(result_df) == sorted(
        (*group_key, amount) for group_key, amount in expected.items()
    )


def test_ranks_and_running_totals_continue_across_partitions(wide):
    df = skewed(wide)
    sorted_rows = sorted(collect_rows(df), key=lambda row: (-row[0], row[1]))
    totals = list(accumulate(value for _, value in sorted_rows))
    expected = [
        (*row, index + 1, totals[index], totals[-1])
        for index, row in enumerate(sorted_rows)
    ]
    assert collect_rows(
        with_global_rank(df, [desc("key"), asc("value")], "value")
    ) == sorted(expected)


@pytest.mark.parametrize("band_width", [None, 7])
def test_quantiles_are_exact(spark, band_width):
    values = sorted(Random(3).choices(range(-50, 50), k=200))
    counts_df = count_by(
        pairs(spark, *((None, value) for value in values)), "key", "value"
    )
    result_df = with_cumulative_counts(counts_df, ["key"], "value", band_width).agg(
        quantile("value", 50), quantile("value", 95)
    )
    assert collect_rows(result_df) == [(values[99], values[189])]


def test_connected_components_handles_chains_spanning_multiple_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    nodes = Random(4).sample(range(10_000), 900)
    chain = nodes[:600]
    star = nodes[600:897]
    ring = nodes[897:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(ring * 2),
        (-1, -1),
        (-2, None),
    ]
    labels_df = connected_components(create_literal_df(session, edges, "a int, b int"))
    components_df = labels_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(members for _, members in collect_rows(components_df)) == sorted(
        map(sorted, (chain, star, ring))
    )


class TestMerges:
    @pytest.fixture
    def table(self, spark, warehouse):
        table = warehouse.table("core", "pairs")
        table.replace(pairs(spark, ("a", 5), ("b", 5), (None, 5)))
        return table

    def test_insert_new_keys_preserves_existing_rows_and_duplicates_of_new_keys(
        self, spark, table
    ):
        merge.insert_new_keys(
            table, pairs(spark, ("a", 1), ("c", 1), ("c", 1), (None, 5)), ["key"]
        )
        assert collect_rows(table.read()) == [
            (None, 5),
            (None, 5),
            ("a", 5),
            ("b", 5),
            ("c", 1),
            ("c", 1),
        ]

    def test_insert_new_rows_deduplicates_including_nulls(self, spark, table):
        merge.insert_new_rows(
            table, pairs(spark, ("a", 5), ("a", None), ("a", None), (None, 5))
        )
        assert collect_rows(table.read()) == [
            (None, 5),
            ("a", None),
            ("a", 5),
            ("b", 5),
        ]

    def test_upsert_replaces_matched_rows_and_never_matches_null_keys(
        self, spark, table
    ):
        for _ in range(2):
            merge.upsert(
                table,
                pairs(spark, ("a", None), ("c", 1), (None, 1)),
                ["key"],
                Load("feed", "1"),
            )
        assert collect_rows(table.read()) == [
            (None, 1),
            (None, 5),
            ("a", None),
            ("b", 5),
            ("c", 1),
        ]

    def test_upsert_greatest_ignores_stale_rows(self, spark, table):
        merge.upsert_greatest(
            table, pairs(spark, ("a", 1), ("b", 9)), ["key"], ["value"]
        )
        assert collect_rows(table.read()) == [(None, 5), ("a", 5), ("b", 9)]

    def test_add_to_totals_is_idempotent_per_load_and_drops_empty_groups(
        self, spark, table
    ):
        deltas_df = pairs(spark, ("a", -5), (None, 1))
        for _ in range(2):
            merge.add_to_totals(
                table, deltas_df, ["key"], Load("feed", "1"), keep=col("value") > 0
            )
        assert collect_rows(table.read()) == [(None, 6), ("b", 5)]

    def test_require_unique_keys_rejects_only_non_null_duplicates(self, spark):
        merge.require_unique_keys(pairs(spark, (None, 1), (None, 1), ("a", 1)), ["key"])
        with pytest.raises(merge.DuplicateKeyError, match="'a'"):
            merge.require_unique_keys(pairs(spark, ("a", 1), ("a", 1)), ["key"])
