import hashlib
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from respframe.llm import exact_dedup, queries, queries_sql
from respframe.llm.exact_dedup import drop_exact_duplicates, exact_groups
from tests.comparison import assert_same_rows, connect, run_sql
from tests.llm.helpers import EDGE_CASE_ROWS, rows_of


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), index == 0, digest)
            for index, doc_id in enumerate(ids)
        ]
    return sorted(expected, key=repr)


def test_query_matches_reference_sql(spark, learnable_dir):
    expected = run_sql(connect(learnable_dir), queries_sql.EXACT_DUPLICATES)
    assert_same_rows(queries.exact_duplicates(spark, learnable_dir).toArrow(), expected)


def test_oversized_buckets_are_repartitioned(frame, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [
        (
            n,
            (
                "hot " * 50
                if n % 3 == 0
                else "huge" * 9000 if n % 50 == 1 else f"text {n % 97}"
            ),
        )
        for n in range(600)
    ]
    docs_df = frame("doc_id long, text string", rows)
    assert len(exact_dedup._build_partition_levels(docs_df, F.lit(True), 4096)) > 1
    assert rows_of(exact_groups(docs_df, bucket_bytes=4096)) == brute_force_dedup(rows)
    retained_ids = {row[0] for row in brute_force_dedup(rows) if row[3]}
    assert sorted(drop_exact_duplicates(docs_df, bucket_bytes=4096).collect()) == [
        row for row in rows if row[0] in retained_ids
    ]


def test_hash_collisions_are_not_treated_as_duplicates():
    records = pa.table(
        {"doc_id": [1, 2, 3, 4], "hash": [7] * 4, "content": [b"a", b"b", b"a", b"a "]}
    )
    assert exact_dedup._find_representatives(records).tolist() == [2, 1, 2, 3]


def test_handles_edge_case_rows(awkward_docs):
    assert rows_of(exact_groups(awkward_docs)) == brute_force_dedup(EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(awkward_docs)
    assert deduped_df.dtypes == awkward_docs.dtypes
    assert rows_of(deduped_df) == sorted(
        {row for row in rows_of(awkward_docs) if row[1] is not None}, key=repr
    )


def test_preserves_null_text_in_retained_row(frame):
    assert drop_exact_duplicates(
        frame("doc_id long, text string", [(1, ""), (2, None)])
    ).collect() == [(2, None)]


def test_handles_empty_input(no_docs):
    assert exact_groups(no_docs).collect() == []


def test_arrow_udfs_return_only_bigint_and_boolean_columns(
    frame, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [(n, "hot " * 200 if n < 30 else f"text {n}") for n in range(40)]
    output_dtypes = set()
    docs_df = frame("doc_id long, text string", rows)

    def record_output_dtypes(method):
        def wrapper(*args):
            result = method(*args)
            output_dtypes.update(dtype for _, dtype in result.dtypes)
            return result

        return wrapper

    for cls, name in (
        (type(docs_df), "mapInArrow"),
        (type(docs_df.groupBy()), "applyInArrow"),
    ):
        monkeypatch.setattr(cls, name, record_output_dtypes(getattr(cls, name)))
    assert (
        sorted(drop_exact_duplicates(docs_df, bucket_bytes=4096).collect()) == rows[29:]
    )
    assert output_dtypes == {"bigint", "boolean"}
