-- The vault's mart after the first delivery.
WITH fact AS ${first_vault_fact}
SELECT * FROM ${annual_revenue(fact)}
