"""Approximate and predictive analytics: sketches, projections and ML models."""
