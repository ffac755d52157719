"""The star schema: raw extracts, staging, dimensions, the event fact table and the revenue marts."""
