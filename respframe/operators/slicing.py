"""Positional indexing and slicing of DataFrame rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe.operators.ordering import IdBlockIndex
from respframe.schema import FOLDER_KEYS
from respframe.session import materialize

Positions = int | slice | Sequence[int]


def resolve_position_range(positions: Positions, n_rows: int) -> range:
    """Resolve an index, slice or list to a contiguous range. Negative indices count from the end."""
    if isinstance(positions, slice):
        if positions.step not in (None, 1):
            raise ValueError("only consecutive positions can be fetched")
        return range(n_rows)[positions]
    indices = [
        range(n_rows)[position]
        for position in ([positions] if isinstance(positions, int) else positions)
    ]
    if any(current != previous + 1 for previous, current in zip(indices, indices[1:])):
        raise ValueError("only consecutive positions can be fetched")
    return range(indices[0], indices[-1] + 1) if indices else range(0)


class RowIndex:
    """Positional access to rows ordered by dataset, context and `row_id`: `RowIndex(rows)[100:200]`.

    Each lookup sorts only the ID blocks that overlap the requested range.
    """

    def __init__(self, rows: DataFrame):
        self._columns = rows.columns
        self._index = IdBlockIndex(rows, leading=FOLDER_KEYS)

    def __len__(self) -> int:
        return self._index.n_rows

    def __getitem__(self, positions: Positions) -> DataFrame:
        """Return the rows at `positions` with a `row_index` column."""
        row_range = resolve_position_range(positions, len(self))
        offset = F.col("_first")
        overlapping = self._index.blocks.where(
            (offset < row_range.stop) & (offset + F.col("_n_rows") > row_range.start)
        )
        indexed = self._index.numbered("row_index", materialize(overlapping)).select(
            "row_index", *self._columns
        )
        return indexed.where(
            F.col("row_index").between(row_range.start, row_range.stop - 1)
        )
