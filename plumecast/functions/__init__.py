"""Column expressions that use only built-in Spark functions and are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import col

type ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, passing existing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]
