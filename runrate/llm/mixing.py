"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is its target size divided by its actual size. Each document's copy count is
drawn from a Poisson distribution with that mean, so the target mix is met in expectation without
sorting or collecting any source.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    lit,
    log,
    octet_length,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from runrate.llm.frames import columns_except, uniform
from runrate.operators.joins import skew_aware_join
from runrate.sources.scratch import materialize


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``.

    Terms are computed in log space to avoid underflow for large means. The search extends far enough
    into the tail that the remaining probability mass is below double precision.
    """

    def make_state(count: Column, log_pmf: Column, cdf: Column) -> Column:
        return struct(
            count.alias("count"), log_pmf.alias("log_term"), cdf.alias("reached")
        )

    def update_state(acc: Column, count: Column) -> Column:
        log_pmf = acc["log_term"] + log(mean / count)
        next_state = make_state(count, log_pmf, acc["reached"] + exp(log_pmf))
        return when(acc["reached"] < probability, next_state).otherwise(acc)

    counts = sequence(lit(1).cast("long"), ceil(mean + 9 * sqrt(mean) + 12))
    return aggregate(
        counts, make_state(lit(0).cast("long"), -mean, exp(-mean)), update_state
    )["count"]


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the text ``size`` in bytes, ``target_share`` and repetition ``rate`` of each ``source``.

    ``weights`` are normalised to sum to one over the sources that have text; unlisted sources get zero
    weight. By default, a source's weight is its size to the power ``1 / temperature``, which upsamples
    small sources. The target size of the mix is ``epochs`` times the corpus size.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and weights and epochs must not be negative"
        )
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(octet_length("text")).alias("size"))
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        map_entries = [
            (lit(name), lit(float(weight)))
            for name, weight in weights.items()
            if name is not None
        ]
        source_weight = create_map(*chain.from_iterable(map_entries)).cast(
            "map<string,double>"
        )[col("source")]
        weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            source_weight
        )
    weighted = sizes.withColumn("weight", when(col("size") > 0, weight))
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = coalesce("weight", lit(0.0)) / (total_weight or 1.0)
    rate = coalesce(
        try_divide(share * float(epochs * (total_size or 0)), "size"), lit(0.0)
    )
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document at its source's rate (see ``compute_repetition_rates``) and shuffle globally.

    Adds a zero-based ``copy`` index and the ``shuffle_key`` that orders the result, overwriting existing columns
    with those names. Counts and order depend only on the seed, ``doc_id``, ``source`` and the text.

    A null source is treated as a separate source. Null and empty texts add no size but are replicated at their
    source's rate; sources with no text at all are dropped. Texts are never truncated. Duplicate rows get the
    same copy count, null ids are hashed like any other value, and empty input produces empty output.
    """
    rates = compute_repetition_rates(
        docs, weights, temperature=temperature, epochs=epochs
    )
    source_key = struct("source").alias("source")
    passthrough_columns = columns_except(docs, "copy", "shuffle_key")
    output_names = [*docs.select(*passthrough_columns).columns, "copy", "shuffle_key"]
    aliased_columns = [
        column.alias(f"_{i}") for i, column in enumerate(passthrough_columns)
    ]
    with_draws = docs.select(
        *aliased_columns,
        source_key,
        uniform(seed, "doc_id", "source", "text").alias("draw"),
    )
    with_rates = skew_aware_join(
        with_draws, rates.select(source_key, "rate"), ["source"], "inner"
    )
    with_counts = with_rates.withColumn(
        "copies", poisson_quantile(col("draw"), col("rate"))
    )
    copy_indices = when(
        col("copies") > 0, sequence(lit(0).cast("long"), col("copies") - 1)
    )
    replicated = with_counts.withColumn("copy", explode(copy_indices)).withColumn(
        "shuffle_key", xxhash64("draw", "copy")
    )
    return (
        replicated.drop("source", "draw", "rate", "copies")
        .toDF(*output_names)
        .orderBy("shuffle_key")
    )
