"""Data Vault: an insert-only, hash-keyed history of the change feed, with a downstream fact table and mart."""
