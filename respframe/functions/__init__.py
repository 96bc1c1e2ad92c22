"""Column expressions based on built-in Spark functions, plus conversion helpers for Arrow batches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(col: ColumnLike) -> Column:
    """Return a Column from either a Column or a column name, the two forms that Spark functions accept."""
    return F.col(col) if isinstance(col, str) else col
