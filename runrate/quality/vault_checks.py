"""Numbered checks for a loaded vault: key uniqueness and referential integrity with the hub."""

from pyspark.sql import DataFrame

from runrate.operators import assertions
from runrate.operators.assertions import Check, ForeignKey, RowRule, Unique, not_null
from runrate.vault.records import EVENT_KEY, LINK_KEYS, SATELLITE_KEY
from runrate.vault.store import FACT, HUB, LINK, SATELLITE, Vault

# Loads keep rows that fail checks 3, 4 and 9, so those measure feed quality. The others validate the load logic.
VAULT_CHECKS: dict[int, Check] = {
    1: Unique(HUB, ("subscription_hk",), screened=True),
    2: RowRule(
        HUB,
        "subscription_hk is the hash of subscription_bk",
        offends="subscription_hk IS DISTINCT FROM sha2(subscription_bk, 256)",
        row_key="subscription_bk",
    ),
    3: Unique(SATELLITE, SATELLITE_KEY, screened=True),
    4: not_null(SATELLITE, "load_dts", row_key="subscription_hk"),
    5: ForeignKey(
        SATELLITE, "subscription_hk", HUB, row_key="subscription_hk", hashed=True
    ),
    6: Unique(LINK, tuple(LINK_KEYS), screened=True),
    7: ForeignKey(LINK, "subscription_hk", HUB, row_key="subscription_hk", hashed=True),
    8: Unique(FACT, EVENT_KEY, among="event_type IS NOT NULL", screened=True),
    9: not_null(FACT, "event_type", row_key="subscription_id"),
    10: ForeignKey(
        FACT,
        "subscription_id",
        HUB,
        row_key="subscription_id",
        parent_column="subscription_bk",
    ),
}


def build_integrity_report(vault: Vault) -> DataFrame:
    """Return one row per check with its violation count, skipping checks on tables that were never loaded."""
    optional_tables = (vault.satellite, vault.link, vault.fact)
    tables = {HUB: vault.hub.read()} | {
        table.name: table.read() for table in optional_tables if table.exists()
    }
    checks = {
        number: check for number, check in VAULT_CHECKS.items() if check.table in tables
    }
    return assertions.report(checks, assertions.find_violations(checks, tables))
