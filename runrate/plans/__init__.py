"""End-to-end jobs that build or update several tables in dependency order."""
