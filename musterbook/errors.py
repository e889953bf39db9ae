"""Exceptions raised by musterbook jobs."""


class MusterbookError(Exception):
    """Base class for input or configuration errors that require manual intervention."""


class SchemaError(MusterbookError):
    """A table or file has a missing or incorrectly typed column."""


class SettingError(MusterbookError):
    """A session setting is missing or invalid."""


class UnreadableFileError(MusterbookError):
    """A file is corrupt, or its contents do not match its name."""


class DataCheckError(MusterbookError):
    """A result violates a data quality constraint that downstream jobs depend on."""


class ConvergenceError(MusterbookError):
    """Model training did not converge, so the results are unreliable."""
