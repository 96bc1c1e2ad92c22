"""Helpers for passing texts to Python tasks in chunks of bounded size."""

from collections.abc import Callable
from typing import Any, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from respframe.functions import ColumnLike, column

CHUNK_BYTES = 4 << 20


def to_utf8(text: ColumnLike) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(text).cast("string"), F.lit("")).cast("binary")


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode binary texts to strings, substituting the replacement character for invalid UTF-8."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most `limit`. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of binary texts that are small enough to split into words or tokens in one batch."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def map_texts(
    function: Callable[[pa.Array], Any],
    text: ColumnLike,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `function` as an Arrow UDF. It takes a chunk of binary texts and must return one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts, chunk_bytes):
                yield pa.array(function(texts[chunk]), arrow_type)

    # Marked nondeterministic only to stop the optimiser from evaluating the UDF again for a filter on its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(to_utf8(text))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every `i`."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
