"""Named errors raised when a load must stop."""


class LoadError(Exception):
    """Base class for every error that stops a warehouse load."""


class EmptyTableError(LoadError):
    """A table that must have rows has none."""

    def __init__(self, table: str):
        super().__init__(f"table {table!r} has no rows")
        self.table = table


class InvalidDateError(LoadError):
    """Date text that is not a valid day/month/year."""

    def __init__(self, counts: dict[str, int]):
        detail = ", ".join(f"{k}: {v}" for k, v in counts.items())
        super().__init__(f"invalid date text ({detail})")
        self.counts = counts


class MissingColumnError(LoadError):
    """An input file lacks a column the load needs."""

    def __init__(self, path: str, missing: list[str]):
        super().__init__(f"{path}: missing column(s) {', '.join(missing)}")
        self.path = path
        self.missing = missing


class MissingFileError(LoadError):
    """An input file the load needs does not exist."""

    def __init__(self, path: str):
        super().__init__(f"{path}: no such file")
        self.path = path


class PublishError(LoadError):
    """Writing a warehouse run failed; the previous complete run stays current."""
