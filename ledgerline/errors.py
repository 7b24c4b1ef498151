"""Errors raised by the gates, sources and sinks.

All of them derive from ``ValueError`` so that callers written against plain
validation errors keep working.
"""


class LedgerError(ValueError):
    """Base class of every error the library raises on purpose."""


class TableCheckError(LedgerError):
    """A required table is missing or has no rows."""

    def __init__(self, table: str, status: str):
        self.table = table
        self.status = status
        super().__init__(f'table "{table}" is {status}')


class MissingColumnsError(LedgerError):
    """A table lacks columns that a later step needs."""

    def __init__(self, missing: list[str]):
        self.missing = list(missing)
        super().__init__(f"missing required columns: {', '.join(self.missing)}")


class SchemaMismatchError(LedgerError):
    """Stored files do not carry the declared schema."""

    def __init__(self, path: str, problems: dict[str, str]):
        self.path = path
        self.problems = dict(problems)
        listed = "; ".join(f"{name}: {why}" for name, why in self.problems.items())
        super().__init__(f"stored schema at {path} differs from the declared one: {listed}")


class SourceNotFoundError(LedgerError, FileNotFoundError):
    """An input location does not exist or holds no data files."""


class MissingDestinationError(LedgerError):
    """A table has no destination to be written to."""


class FormatUnavailableError(LedgerError):
    """The requested table format has no connector in this Spark installation."""
