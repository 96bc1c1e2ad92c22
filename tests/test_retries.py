"""Results must not change when Spark retries failed tasks."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from respframe import ShardStore
from respframe.operators.batches import sequential_batches, shuffled_batches
from respframe.plans.inputs import labelled_rows
from respframe.session import materialize, materialize_with_metrics
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return materialize(
        labelled_rows(spark, data_dir).where("dataset = 'atlas_p1'").repartition(3)
    )


@pytest.fixture(scope="module")
def flaky_rows(rows):
    """Return the same rows from tasks that fail on the first attempt and reorder their output on retry."""

    def fail_first_attempt(batches):
        is_retry = TaskContext.get().attemptNumber() > 0
        for batch in batches:
            yield batch.take(list(reversed(range(len(batch))))) if is_retry else batch
        if not is_retry:
            raise ConnectionError("made up for the test")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def test_metrics_do_not_double_count_retried_rows(rows, flaky_rows):
    df, metrics = materialize_with_metrics(flaky_rows, n_rows=F.count("*"))
    assert metrics["n_rows"] == df.count() == rows.count()


@pytest.mark.parametrize(
    "batched",
    [lambda df: sequential_batches(df, 7), lambda df: shuffled_batches(df, 7, [1])],
)
def test_batching_is_unaffected_by_retries(rows, flaky_rows, batched):
    assert_same_rows(batched(flaky_rows).toArrow(), batched(rows).toArrow())


def test_store_write_is_unaffected_by_retries(spark, rows, flaky_rows, tmp_path):
    store = ShardStore(spark, str(tmp_path), shard_rows=100)
    store.write(flaky_rows, "v1", columns=rows.drop("split").columns)
    assert_same_rows(store.read().toArrow(), rows.toArrow())
