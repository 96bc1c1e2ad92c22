import zlib
from collections import Counter

import pytest

import corpus_pipeline
from respframe.llm import queries
from respframe.session import materialize
from tests.llm.helpers import assert_packed, rows_of, simhash, simhash_components


def run_and_check_stages(spark, docs, data_dir):
    """Return the input rows and each stage's output, asserting that stages before packing emit only input rows."""
    results = [rows_of(docs)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output = materialize(stage(spark, docs, data_dir))
        assert output.dtypes == docs.dtypes, name
        results.append(rows_of(output))
        assert set(results[-1]) <= set(results[-2]), name
        docs = output
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert_packed(packed, 2048)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row[0] for row in results[-1]
    )
    return [*results, packed]


def test_each_stage_produces_expected_rows(spark, learnable_dir):
    docs = queries.read_documents(spark, learnable_dir)
    raw, non_toxic, exact_deduped, near_deduped, mixed, packed = run_and_check_stages(
        spark, docs, learnable_dir
    )
    assert len(raw) > len(non_toxic) > len(exact_deduped) > len(near_deduped)

    accepted = (
        queries.toxicity_scores(spark, learnable_dir).where("predicted = 0").collect()
    )
    assert sorted(row[0] for row in non_toxic) == sorted(row.doc_id for row in accepted)
    assert sorted(exact_deduped) == sorted(
        {row[1]: row for row in sorted(non_toxic)}.values()
    )
    component_ids = simhash_components(
        {row[0]: simhash(row[1]) for row in exact_deduped}
    )
    assert sorted(row[0] for row in near_deduped) == sorted(set(component_ids.values()))
    assert {1, 2} <= set(Counter(mixed).values()) <= {1, 2, 3} and set(mixed) < set(
        near_deduped
    )
    assert sorted(corpus_pipeline.run(spark, learnable_dir).collect()) == sorted(packed)


@pytest.mark.parametrize("table", ["awkward_docs", "no_docs"])
def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, learnable_dir, request, table
):
    run_and_check_stages(spark, request.getfixturevalue(table), learnable_dir)


def test_failed_build_resumes_and_writes_sequences_matching_manifest(
    spark, learnable_dir, tmp_path, monkeypatch
):
    def fail(spark, docs, data_dir):
        return docs.where("raise_error('a made-up failure') IS NULL")

    _, dedup, _, _, packing = corpus_pipeline.STAGES
    out_dir = str(tmp_path / "corpus [1]")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="a made-up failure"
    ):
        patch.setattr(corpus_pipeline, "STAGES", [dedup, packing])
        patch.setattr(corpus_pipeline, "pack_with_ids", fail)
        corpus_pipeline.build_corpus(spark, learnable_dir, out_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("exact_dedup", fail), packing])
    tables = corpus_pipeline.build_corpus(spark, learnable_dir, out_dir)
    sequences = dict(tables["sequences"].select("sequence_id", "ids").collect())
    pieces = corpus_pipeline.pack(spark, tables["exact_dedup"], learnable_dir).collect()
    assert (
        sum(map(len, sequences.values()))
        == 4 * sum(piece.length for piece in pieces)
        > 0
    )
    for piece in pieces:
        assert (
            zlib.crc32(
                sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )
