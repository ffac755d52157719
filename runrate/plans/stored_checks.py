"""Run the sixteen quality checks on a stored star schema, regardless of which job built or last updated it."""

from runrate import model
from runrate.errors import RefusedError
from runrate.plans.incremental_refresh import is_incremental
from runrate.quality.suite import STAR_CHECKS, QualityReport, run_checks
from runrate.sources.warehouse import Warehouse
from runrate.star.maintenance import get_current_subscriptions_table

_CHECKED = (
    model.STG_BILLING,
    model.DIM_SUBSCRIPTIONS,
    model.DIM_CUSTOMERS,
    model.DIM_PLANS,
    model.FCT_EVENTS,
    model.MART_REVENUE,
)


def validate_star(warehouse: Warehouse) -> QualityReport:
    """Validate the stored tables and record the results, without reading extracts or modifying those tables."""
    tables = {table.name: warehouse.declared(table) for table in _CHECKED}
    if is_incremental(warehouse):
        tables[model.DIM_SUBSCRIPTIONS.name] = get_current_subscriptions_table(
            warehouse
        )
    missing = [name for name, table in tables.items() if not table.exists()]
    if missing:
        raise RefusedError(
            f"{warehouse.location} lacks the tables {', '.join(missing)}"
        )
    return run_checks(
        warehouse, STAR_CHECKS, {name: table.read() for name, table in tables.items()}
    )
