"""Errors that callers are expected to handle."""


class InvalidPatternError(ValueError):
    """Raised when a title pattern is not a valid Java regular expression."""


class RejectedRowsError(ValueError):
    """Raised when a strict load finds rows that would otherwise be quarantined."""
