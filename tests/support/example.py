"""A worked example of ten synthetic subscriptions, small enough to verify by hand."""

from pathlib import Path

from tests.support.records import customer, plan, subscription, write_csv

_BILLING_FIELDS = (
    "customer_id",
    "plan_id",
    "billing_cycle",
    "monthly_price_usd",
    "annual_price_usd",
    "start_date",
)


def _subscription(subscription_id: str, *values: str, **overrides: str) -> dict:
    return subscription(
        subscription_id, **dict(zip(_BILLING_FIELDS, values, strict=True)), **overrides
    )


BILLING = [
    _subscription(
        "sub_001",
        "cus_A1",
        "plan_pro",
        "monthly",
        "49.00",
        "",
        "2024-01-15",
        trial_end_date="2024-01-14",
    ),
    _subscription(
        "sub_002", "cus_A2", "plan_pro", "annual", "49.00", "490.00", "2024-02-01"
    ),
    _subscription(
        "sub_003", "cus_A3", "plan_starter", "monthly", "19.00", "", "2024-01-20"
    ),
    _subscription(
        "sub_004",
        "cus_A4",
        "plan_pro",
        "monthly",
        "49.00",
        "",
        "2024-01-10",
        status="cancelled",
    ),
    _subscription(
        "sub_005",
        "cus_A5",
        "plan_enterprise",
        "annual",
        "199.00",
        "1990.00",
        "2024-01-05",
    ),
    _subscription(
        "sub_006",
        "cus_A6",
        "plan_starter",
        "monthly",
        "19.00",
        "",
        "2024-02-10",
        trial_end_date="2024-02-09",
    ),
    _subscription(
        "sub_007", "cus_A7", "plan_enterprise", "annual", "199.00", "", "2023-12-01"
    ),
    _subscription(
        "sub_008", "cus_A8", "plan_pro", "monthly", "49.00", "", "2024-03-01"
    ),
    _subscription(
        "sub_009",
        "cus_A9",
        "plan_pro",
        "annual",
        "49.00",
        "490.00",
        "2024-01-20",
        status="cancelled",
    ),
    _subscription(
        "sub_010", "cus_A10", "plan_starter", "annual", "19.00", "190.00", "2024-03-05"
    ),
]
CUSTOMERS = [
    customer("cus_A1", country_code="JP", customer_segment="SMB"),
    customer("cus_A2", country_code="US", customer_segment="Mid-Market"),
    customer("cus_A3", country_code="JP", customer_segment="SMB"),
    customer("cus_A4", country_code="US", customer_segment="SMB"),
    customer("cus_A5", country_code="US", customer_segment="Enterprise"),
    customer("cus_A6", country_code="JP", customer_segment="SMB"),
    customer("cus_A7", country_code="DE", customer_segment="Enterprise"),
    customer("cus_A8", country_code="JP", customer_segment="Mid-Market"),
    customer("cus_A9", country_code="US", customer_segment="Mid-Market"),
    customer("cus_A10", country_code="JP", customer_segment="SMB"),
]
PLANS = [
    plan("plan_starter", plan_tier="Starter", plan_category="Self-Service"),
    plan("plan_pro", plan_tier="Pro", plan_category="Sales-Assisted"),
    plan("plan_enterprise", plan_tier="Enterprise", plan_category="Sales-Assisted"),
]

# Expected event values per subscription: customer, plan, cycle, MRR, ARR, country, segment, tier and category.
EVENT_VALUES = [
    "sub_001 | cus_A1 | plan_pro | monthly | 49.00 | null | JP | SMB | Pro | Sales-Assisted",
    "sub_002 | cus_A2 | plan_pro | annual | 40.83 | 490.00 | US | Mid-Market | Pro | Sales-Assisted",
    "sub_003 | cus_A3 | plan_starter | monthly | 19.00 | null | JP | SMB | Starter | Self-Service",
    "sub_004 | cus_A4 | plan_pro | monthly | 49.00 | null | US | SMB | Pro | Sales-Assisted",
    "sub_005 | cus_A5 | plan_enterprise | annual | 165.83 | 1990.00 | US | Enterprise | Enterprise | Sales-Assisted",
    "sub_006 | cus_A6 | plan_starter | monthly | 19.00 | null | JP | SMB | Starter | Self-Service",
    "sub_007 | cus_A7 | plan_enterprise | annual | 199.00 | 2388.00 | DE | Enterprise | Enterprise | Sales-Assisted",
    "sub_008 | cus_A8 | plan_pro | monthly | 49.00 | null | JP | Mid-Market | Pro | Sales-Assisted",
    "sub_009 | cus_A9 | plan_pro | annual | 40.83 | 490.00 | US | Mid-Market | Pro | Sales-Assisted",
    "sub_010 | cus_A10 | plan_starter | annual | 15.83 | 190.00 | JP | SMB | Starter | Self-Service",
]
# Expected rows for the two marts.
MART_ARR = [
    "2023 | plan_enterprise | DE | 1 | 2388.00 | 2388.00 | 2023-12-31",
    "2024 | plan_enterprise | US | 1 | 1990.00 | 1990.00 | 2024-12-31",
    "2024 | plan_pro | US | 2 | 980.00 | 490.00 | 2024-12-31",
    "2024 | plan_starter | JP | 1 | 190.00 | 190.00 | 2024-12-31",
]
MART_REVENUE_SUMMARY = [
    "2023 | 2023-12 | Enterprise | Sales-Assisted | DE | Enterprise | 1 | 199.00 | 2388.00",
    "2024 | 2024-01 | Enterprise | Sales-Assisted | US | Enterprise | 1 | 165.83 | 1990.00",
    "2024 | 2024-01 | Pro | Sales-Assisted | JP | SMB | 1 | 49.00 | 0.00",
    "2024 | 2024-01 | Pro | Sales-Assisted | US | Mid-Market | 1 | 40.83 | 490.00",
    "2024 | 2024-01 | Pro | Sales-Assisted | US | SMB | 1 | 49.00 | 0.00",
    "2024 | 2024-01 | Starter | Self-Service | JP | SMB | 1 | 19.00 | 0.00",
    "2024 | 2024-02 | Pro | Sales-Assisted | US | Mid-Market | 1 | 40.83 | 490.00",
    "2024 | 2024-02 | Starter | Self-Service | JP | SMB | 1 | 19.00 | 0.00",
    "2024 | 2024-03 | Pro | Sales-Assisted | JP | Mid-Market | 1 | 49.00 | 0.00",
    "2024 | 2024-03 | Starter | Self-Service | JP | SMB | 1 | 15.83 | 190.00",
]


def write_extracts(output_dir: Path, billing: list[dict] = BILLING) -> dict[str, str]:
    """Write the three extracts as CSV files, and return their paths by name."""
    extracts = {"billing": billing, "customers": CUSTOMERS, "plans": PLANS}
    return {
        name: write_csv(output_dir / f"{name}.csv", records)
        for name, records in extracts.items()
    }
