"""Errors raised by jobs when their inputs break a rule they rely on."""


class ChunkError(RuntimeError):
    """A chunk's columns disagree in length, or a needed column is missing."""


class ColumnRequestError(ValueError):
    """A requested column list is empty or names a column that is not stored."""


class SchemaError(ValueError):
    """A schema cannot be flattened, conformed or labelled as asked."""


class AuditError(RuntimeError):
    """A written store does not hold every record the load meant to store."""
