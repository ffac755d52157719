"""Revenue reports for finance, built from the subscription book and the marts."""
