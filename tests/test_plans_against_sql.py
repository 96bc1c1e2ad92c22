"""Compare each job that can be expressed in SQL with its reference query on edge-case data."""

import pytest

from respframe.plans import (
    ingest,
    ingest_sql,
    runs,
    runs_sql,
    storage,
    storage_sql,
)
from tests import laws
from tests.comparison import assert_same_rows, run_sql

# Each case ends with the random or implementation-defined column and the check for its invariants.
PARTIAL_SQL_CASES = [
    (
        ingest.ingest_compound_assay,
        ingest_sql.COMPOUND_MEANS,
        "split",
        laws.context_split,
    ),
    (
        ingest.ingest_knockout_assay,
        ingest_sql.KNOCKOUT_MEANS,
        "split",
        laws.context_split,
    ),
    (ingest.ingest_cell_screen, ingest_sql.CELL_MEANS, "split", laws.context_split),
    (
        ingest.ingest_growth_screen,
        ingest_sql.GROWTH_VIABILITY,
        "split",
        laws.context_split,
    ),
    (
        ingest.preprocess_cell_counts,
        ingest_sql.MEAN_LOG_EXPRESSION,
        "split",
        laws.context_split,
    ),
    (
        storage.signatures_to_store,
        storage_sql.PAIR_CHECKSUMS,
        "split",
        laws.leakage_safe_split,
    ),
    (
        storage.write_shard_store,
        storage_sql.STORE_CONTENTS,
        "n_shards",
        laws.enough_shards,
    ),
    (
        runs.group_runs_by_config,
        runs_sql.CONFIG_GROUPS,
        "config_hash",
        laws.one_hash_per_group,
    ),
]


@pytest.mark.parametrize(
    ("job", "statement", "open_column", "check_laws"),
    PARTIAL_SQL_CASES,
    ids=[job.__name__ for job, *_ in PARTIAL_SQL_CASES],
)
def test_deterministic_columns_match_reference_sql(
    spark, data_dir, duck, job, statement, open_column, check_laws
):
    result = job(spark, data_dir).toArrow()
    assert result[open_column].null_count == 0
    check_laws(result.to_pandas())
    assert_same_rows(result.drop_columns(open_column), run_sql(duck, statement))
