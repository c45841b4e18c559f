"""Column expressions. They run no job and work alike on batch and streaming frames."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return ``value`` itself, or the column that it names."""
    return col(value) if isinstance(value, str) else value
