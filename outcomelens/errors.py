"""User-facing job errors with actionable messages."""

from collections.abc import Sequence


class MissingInputError(FileNotFoundError):
    """A table, model or encoder was not found at the given location."""


class MissingColumnsError(ValueError):
    """A table is missing required columns; ``columns`` lists all of them."""

    def __init__(self, columns: Sequence[str], table: str = "the table"):
        super().__init__(f"Columns missing from {table}: {', '.join(columns)}")
        self.columns = list(columns)


class UnusableDataError(ValueError):
    """The input exists, but its data cannot produce a meaningful result."""


class StepFailedError(RuntimeError):
    """A step of a multi-step run failed; ``step`` holds its name."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"Step '{step}' failed: {cause}")
        self.step = step
