"""Subscription history, rebuilt from the change feed because the dimension keeps only the current state."""
