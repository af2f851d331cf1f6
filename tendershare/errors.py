"""Exceptions that identify the input to provide before rerunning a job."""


class TenderShareError(Exception):
    """Base class for this package's exceptions."""


class MissingInputError(TenderShareError):
    """Raised when a directory contains none of the required input files."""


class MissingTableError(TenderShareError):
    """Raised when a required table has not been delivered or built."""

    def __init__(self, names: list[str], location: str):
        super().__init__(f"Missing table(s) in {location}: {', '.join(names)}")
        self.names = names


class EmptyTableError(TenderShareError):
    """Raised when a table that requires at least one row is empty."""


class CorruptInputError(TenderShareError):
    """Raised when a job requires complete input but part of it was rejected."""


class MissingRunError(TenderShareError):
    """Raised when a directory has no completed refresh for the requested run date."""
