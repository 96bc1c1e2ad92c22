"""Results must not change when tasks fail partway through and Spark retries them."""

import pytest
from pyspark import TaskContext

from respframe.llm.alignment import LinkCounts, align_documents
from respframe.llm.exact_dedup import exact_groups
from respframe.llm.importance import ImportanceModel, importance_ranking
from respframe.llm.mixing import mixing_plan
from respframe.llm.queries import ALIGNED_TOKENIZERS, packing_manifest
from respframe.llm.sharding import assign_shards
from respframe.llm.warc.reading import read_warc
from respframe.llm.warc.writing import write_warc
from tests.comparison import to_sorted_tuples
from tests.llm.helpers import rows_of


@pytest.fixture(scope="module")
def docs(spark):
    return spark.range(300, numPartitions=3).selectExpr(
        "id AS doc_id",
        "repeat('some words ', CAST(id % 70 AS int) * 9) AS text",
        "concat('s', id % 4) AS source",
    )


@pytest.fixture
def flaky_docs(docs, settings):
    """Return `docs` via tasks that fail once after emitting their batches, then reverse the batch order on retry."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})

    def fail_first_attempt(batches):
        is_retry = TaskContext.get().attemptNumber() > 0
        yield from reversed(list(batches)) if is_retry else batches
        if not is_retry:
            raise ConnectionError("made up for the test")

    return docs.mapInArrow(fail_first_attempt, docs.schema)


OPERATORS = {
    "exact dedup": exact_groups,
    "packing": packing_manifest,
    "mixing": lambda docs: mixing_plan(docs, (5, 2, 1)),
    "resampling": lambda docs: importance_ranking(
        docs, ImportanceModel.fit(docs, docs), share=0.5
    ),
    "sharding": lambda docs: assign_shards(docs, 3),
    "alignment": lambda docs: LinkCounts.of(
        align_documents(docs, *ALIGNED_TOKENIZERS)
    ).documents(),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS.keys())
def test_row_numbering_operators_are_deterministic_under_retries(
    docs, flaky_docs, operator
):
    assert rows_of(operator(flaky_docs)) == rows_of(operator(docs))


def test_write_warc_writes_each_page_exactly_once_under_retries(
    spark, docs, flaky_docs, tmp_path
):
    write_warc(
        flaky_docs.toDF("page_id", "html", "url"), str(tmp_path), file_bytes=2000
    )
    assert to_sorted_tuples(
        read_warc(spark, str(tmp_path)), "page_id"
    ) == to_sorted_tuples(docs, "doc_id")
