"""Data quality: checks that gate a build, and audits that locate and diagnose data issues."""
