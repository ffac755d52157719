-- The vault's fact after the whole feed has streamed in as one delivery.
SELECT * FROM ${first_vault_fact}
