"""The nine star schema tables as one lazy query plan, for jobs that use them without writing them."""

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from runrate.model import STAR_TABLES
from runrate.sources.scratch import materialize
from runrate.star import dimensions, fact, marts, staging


class Star(Mapping[str, DataFrame]):
    """Maps table names to DataFrames built on first access. The fact table represents duplicate rows as counts.

    Set ``reuse_fact`` when a job reads the fact table several times, so that its joins run only once.
    """

    def __init__(
        self,
        billing: DataFrame,
        customers: DataFrame,
        plans: DataFrame,
        *,
        reuse_fact: bool = False
    ):
        self._billing = billing
        self._customers = customers
        self._plans = plans
        self._reuse_fact = reuse_fact
        self._loaded_at = staging.current_time()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in list(self):
            raise KeyError(name)
        return getattr(self, name)

    def __iter__(self) -> Iterator[str]:
        return (model.name for model in STAR_TABLES)

    def __len__(self) -> int:
        return len(STAR_TABLES)

    @cached_property
    def stg_billing_subscriptions(self) -> DataFrame:
        return staging.with_loaded_at(
            staging.stage_billing(self._billing), self._loaded_at
        )

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.with_loaded_at(
            staging.stage_customers(self._customers), self._loaded_at
        )

    @cached_property
    def stg_plans(self) -> DataFrame:
        return staging.with_loaded_at(staging.stage_plans(self._plans), self._loaded_at)

    @cached_property
    def dim_subscriptions(self) -> DataFrame:
        return dimensions.build_subscription_dimension(self.stg_billing_subscriptions)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.build_customer_dimension(self.stg_customers)

    @cached_property
    def dim_plans(self) -> DataFrame:
        return dimensions.build_plan_dimension(self.stg_plans)

    @cached_property
    def fct_subscription_events(self) -> DataFrame:
        events = fact.build_counted_events(
            self.stg_billing_subscriptions,
            self.dim_subscriptions,
            self.dim_customers,
            self.dim_plans,
        )
        return materialize(events) if self._reuse_fact else events

    @cached_property
    def mart_arr(self) -> DataFrame:
        return marts.build_arr_mart(self.fct_subscription_events)

    @cached_property
    def mart_revenue_summary(self) -> DataFrame:
        return marts.revenue_summary(self.fct_subscription_events)
