"""Column expressions for vectors stored as arrays or sparse Spark ML vectors."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from respframe.functions import ColumnLike, column
from respframe.functions.numbers import is_finite

POOLINGS = ("mean", "sum", "max")


def zeros(width: Column | int, dtype: str = "double") -> Column:
    return F.array_repeat(F.lit(0).cast(dtype), width)


def sparse_vector(width: int, indices: Column, values: Column) -> Column:
    """Build a sparse Spark ML vector with `values` at ascending `indices`.

    A JSON round trip is the only way to do this without a Python UDF.
    """
    fields = {
        "type": F.lit(0),
        "size": F.lit(width),
        "indices": indices,
        "values": values.cast("array<double>"),
    }
    vector_struct = F.struct([col.alias(name) for name, col in fields.items()]).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector_struct)), StructType().add("vector", VectorUDT())
    )["vector"]


def one_hot(index: ColumnLike, width: int) -> Column:
    return sparse_vector(width, F.array(index), F.array(F.lit(1.0)))


def affine(
    scalar: ColumnLike, slopes: Sequence[float], intercepts: Sequence[float]
) -> Column:
    """Project a scalar to the vector slopes * scalar + intercepts."""
    return F.array(
        [
            column(scalar) * float(slope) + float(intercept)
            for slope, intercept in zip(slopes, intercepts)
        ]
    )


def all_finite(vector: ColumnLike) -> Column:
    """Return false if the vector is null or contains a null, NaN or infinite element."""
    return F.coalesce(F.forall(vector, is_finite), F.lit(False))


def pool(vectors: ColumnLike, pooling: str) -> Column:
    """Compute the element-wise mean, sum or maximum of a non-empty array of vectors in double precision."""
    if pooling not in POOLINGS:
        raise ValueError(f"unknown pooling {pooling!r}; choose one of {POOLINGS}")
    vectors = column(vectors).cast("array<array<double>>")
    count = F.size(vectors)

    def combine(left: Column, right: Column) -> Column:
        return F.greatest(left, right) if pooling == "max" else left + right

    pooled = F.aggregate(
        F.slice(vectors, 2, count),
        vectors[0],
        lambda acc, vector: F.zip_with(acc, vector, combine),
    )
    return (
        F.transform(pooled, lambda total: total / count)
        if pooling == "mean"
        else pooled
    )


def collect_ordered(value: ColumnLike, order_by: ColumnLike) -> Column:
    """Collect a group's values into an array sorted by `order_by`. Use only on groups of bounded size."""
    return F.sort_array(
        F.collect_list(
            F.struct(column(order_by).alias("key"), column(value).alias("item"))
        )
    )["item"]
