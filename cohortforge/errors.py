"""User-correctable errors. The CLI reports them without a traceback."""


class UsageError(ValueError):
    """Raised when a job cannot run with the given arguments or inputs."""


class MissingColumnsError(UsageError):
    """Raised when a table is missing required columns."""


class MissingDatasetError(UsageError):
    """Raised when a required dataset has not been fully written by an upstream job."""
