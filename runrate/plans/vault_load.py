"""Load a change feed delivery through the raw, staging, hub, satellite, fact and mart tables.

Each step writes one table and records the delivery ID in the same atomic commit. Progress can
therefore be derived from the tables, and a load interrupted at any point can be resumed.
"""

import logging
from collections.abc import Callable
from functools import partial
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, year

from runrate.concurrency import run_concurrently
from runrate.errors import RefusedError
from runrate.functions.hashing import pack_hash
from runrate.functions.money import TOTAL, zero_if_null
from runrate.operators.frames import join_before_after, union_all
from runrate.operators.merge import require_unique_keys
from runrate.sources.literals import create_literal_df
from runrate.sources.warehouse import Load
from runrate.vault import records
from runrate.vault.store import SQL_NAMES, Vault

log = logging.getLogger(__name__)

# Steps downstream of the raw table, each named after the table it writes. A step depends on all steps
# in earlier phases; steps within a phase run concurrently.
PHASES = (("stage",), ("hub", "satellite"), ("fact",), ("mart",))
STEPS = tuple(step for phase in PHASES for step in phase)

_SOURCE = "delivery"


class StepOrderError(RefusedError):
    """Raised when a step is started before its dependencies have completed."""


def load_delivery(
    vault: Vault,
    feed: DataFrame,
    delivery_id: str | None = None,
    *,
    strict: bool = False,
) -> None:
    """Load a delivery end to end, first resuming the previous one if it was interrupted."""
    resume(vault)
    begin_delivery(vault, feed, delivery_id, strict=strict)
    resume(vault)


def begin_delivery(
    vault: Vault,
    feed: DataFrame,
    delivery_id: str | None = None,
    *,
    strict: bool = False,
) -> None:
    """Create any missing tables and load a delivery into the raw table.

    Reusing the ID of any earlier delivery is a no-op; a delivery without an ID is treated as new.
    With ``strict``, a delivery with duplicate fact table merge keys is rejected before any write.
    """
    previous_load = _get_current_load(vault)
    if (
        previous_load
        and delivery_id
        and (delivery_id == previous_load.id or _is_past_delivery(vault, delivery_id))
    ):
        log.info("delivery %s is already known and is skipped", delivery_id)
        return
    pending = get_pending_steps(vault)
    if pending:
        raise StepOrderError(
            f"the previous delivery still needs the steps {', '.join(pending)}"
        )
    if strict:
        require_unique_keys(
            records.build_status_events(records.stage_feed(feed)), records.EVENT_KEY
        )
    vault.create_tables()
    if previous_load:
        vault.past_deliveries.append(
            create_literal_df(vault.spark, [(previous_load.id,)], "delivery_id string"),
            previous_load,
        )
    _run_with_retry(
        "raw", partial(vault.load_raw, feed, Load(_SOURCE, delivery_id or uuid4().hex))
    )


def resume(vault: Vault) -> list[str]:
    """Run the pending steps for the delivery in the raw table and return their names."""
    pending = get_pending_steps(vault)
    for phase in PHASES:
        run_concurrently(
            vault.spark,
            *(partial(run_step, vault, step) for step in phase if step in pending),
        )
    return pending


def get_pending_steps(vault: Vault) -> list[str]:
    """Return the steps that have not yet committed the delivery in the raw table."""
    load = _get_current_load(vault)
    return [
        step for step in STEPS if load and not getattr(vault, step).has_applied(load)
    ]


def run_step(vault: Vault, step: str) -> None:
    """Run one step for the delivery in the raw table, unless it has already completed. Retry once on failure."""
    load = _get_current_load(vault)
    pending = get_pending_steps(vault)
    phase = next((phase for phase in PHASES if step in phase), None)
    if phase is None:
        raise ValueError(f"unknown step {step!r}; the steps are {', '.join(STEPS)}")
    unmet_deps = (
        [upstream for upstream in STEPS[: STEPS.index(phase[0])] if upstream in pending]
        if load
        else ["raw"]
    )
    if unmet_deps:
        raise StepOrderError(f"{step} must wait for {', '.join(unmet_deps)}")
    actions = {
        "stage": lambda: vault.load_stage(vault.raw.read(), load),
        "hub": lambda: vault.load_hub(vault.stage.read(), load),
        "satellite": lambda: vault.load_satellite(
            vault.stage.read(), load, in_months=True
        ),
        "fact": lambda: vault.load_fact(vault.stage.read(), load),
        "mart": lambda: vault.load_mart(load),
    }
    if step in pending:
        _run_with_retry(step, actions[step])
        if vault.is_attached and step == STEPS[-1]:
            vault.attach()


def compare_mart_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return before and after values for every row in either mart snapshot; missing values default to 0."""
    arr_before = zero_if_null("before.arr")
    arr_after = zero_if_null("after.arr")
    return join_before_after(before, after, records.MART_GRAIN).select(
        *records.MART_GRAIN,
        arr_before.alias("arr_before"),
        arr_after.alias("arr_after"),
        (arr_after - arr_before).cast(TOTAL).alias("arr_change"),
        zero_if_null("before.active_annual_subscriptions").alias(
            "subscriptions_before"
        ),
        zero_if_null("after.active_annual_subscriptions").alias("subscriptions_after"),
    )


def compute_control_totals(vault: Vault) -> DataFrame:
    """Return each stored table's row count, distinct subscription count and control total, for reconciling loads."""
    control_specs = (
        (vault.stage, "subscription_id", "mrr_amount"),
        (vault.hub, pack_hash("subscription_hk"), None),
        (vault.satellite, pack_hash("subscription_hk"), "mrr_amount"),
        (vault.fact, "subscription_id", "mrr_amount"),
        (vault.mart, None, "arr"),
    )
    return union_all(
        table.read().agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            (lit(None) if key_col is None else count_distinct(key_col))
            .cast("bigint")
            .alias("subscriptions"),
            (F.sum(amount_col) if amount_col else lit(None))
            .cast(TOTAL)
            .alias("control_total"),
        )
        for table, key_col, amount_col in control_specs
    )


def summarize_tables_by_year(spark: SparkSession) -> DataFrame:
    """Return the current row count, control total and column names per year for each table in ``SQL_NAMES``."""
    year_cols = {"fact": year("event_date"), "mart": col("year_key")}
    amount_cols = {"raw": lit(None), "hub": lit(None), "mart": col("arr")}
    summaries = []
    for step, name in SQL_NAMES.items():
        df = spark.table(name)
        summaries.append(
            df.groupBy(
                lit(name).alias("table_name"),
                year_cols.get(step, year("load_dts")).alias("year_key"),
            ).agg(
                count("*").alias("row_count"),
                F.sum(amount_cols.get(step, col("mrr_amount")))
                .cast(TOTAL)
                .alias("control_total"),
                lit(",".join(df.columns)).alias("column_names"),
            )
        )
    return union_all(summaries)


def _get_current_load(vault: Vault) -> Load | None:
    delivery_id = vault.raw.current().loads.get(_SOURCE)
    return Load(_SOURCE, delivery_id) if delivery_id else None


def _is_past_delivery(vault: Vault, delivery_id: str) -> bool:
    history = vault.past_deliveries
    return (
        history.exists()
        and not history.read().where(col("delivery_id") == delivery_id).isEmpty()
    )


def _run_with_retry(step: str, action: Callable[[], None]) -> None:
    try:
        action()
    except (PySparkException, Py4JError, OSError):
        log.warning("step %s failed and is tried once more", step, exc_info=True)
        action()
    log.info("step %s finished", step)
