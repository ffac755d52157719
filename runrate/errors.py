"""Base exception for non-retryable job failures."""


class RefusedError(ValueError):
    """Raised when the input or stored state prevents a job from running. Retrying unchanged will not help."""
