-- Started subscriptions, MRR and ARR by month, tier, category, country and segment.
WITH fact AS ${fct_subscription_events}
SELECT * FROM ${summary_cells(fact)}
