"""Column names and constants for the long-format response table.

Each row records the change (`value`) in a `readout` (a gene) after applying `perturbation` at `log_dose` for
`time_h` hours, in a given `dataset` and `context` (a cell line).
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

CONTROL = "Control"
DEFAULT_SEED = 13
SHARD_ROWS = 200_000

SPLITS = ("train", "val", "test")
FOLDER_KEYS = ("dataset", "context")
PAIR_KEYS = ("dataset", "context", "perturbation")
SYMBOL_KINDS = ("dataset", "context", "perturbation", "readout")
# Out-of-vocabulary symbols of these kinds have no fallback, so a model cannot score their rows.
STRICT_KINDS = ("dataset", "context", "readout")
COVARIATES = ("log_dose", "time_h")

RESPONSE_COLUMNS = (*SYMBOL_KINDS, *COVARIATES, "value")
# Virtual columns for a row's position within its store folder. They are not stored, but can be read like any other.
POSITION_COLUMNS = ("shard_id", "shard_row")
RESPONSE_SCHEMA = "dataset string, context string, perturbation string, readout string, log_dose double, time_h double, value double"


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str = "the table"
) -> None:
    """Raise ValueError if `df` is missing any of `columns`."""
    actual_columns = df.columns
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise ValueError(
            f"{description} lacks the columns {missing}; it has {actual_columns}"
        )
