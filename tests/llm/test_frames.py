"""Tests for bounded sampling and shuffle file cleanup."""

from pyspark.sql.functions import col, least, lit, when

from runrate.llm.frames import approx_bottom_k, releasing_shuffles, uniform


def test_sample_size_is_near_limit_when_half_of_rows_are_duplicates(spark):
    df = spark.range(20_000).select(least("id", lit(10_000)).alias("key"))
    priority = when(col("key") == 10_000, 1e-9).otherwise(uniform(0, "key"))
    sampled_keys = [row.key for row in approx_bottom_k(df, priority, 1000).collect()]
    assert 970 <= len(set(sampled_keys)) == len(sampled_keys) <= 1000
    assert approx_bottom_k(df, priority, 10_001).count() == 10_001


def test_releasing_shuffles_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with releasing_shuffles(spark):
        (changed_key,) = (
            name
            for name, value in spark.conf.getAll.items()
            if original_conf.get(name) != value
        )
    assert spark.conf.get(changed_key) == "false"
