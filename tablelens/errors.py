"""Exceptions that callers can handle."""


class InvalidRequest(ValueError):
    """Raised when an analysis has invalid arguments for the table, such as an unknown column."""
