import math
from collections import Counter, defaultdict

import pytest
import xxhash

from respframe.llm import queries, skew
from respframe.llm.mixing import mix_sources, mixing_plan, source_targets
from tests.comparison import final_plan, to_sorted_tuples
from tests.llm.helpers import EDGE_CASE_ROWS, rows_of, split_words


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in weights if allocations[name] > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def assert_mixing_invariants(plan, sources_and_texts):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for source, text in sources_and_texts:
        sizes[source] += len(split_words(text))
    for row in plan:
        rows_by_source[row.source].append(row)
    assert len(plan) == len(sources_and_texts)
    for source, target in expected_targets(sizes).items():
        rows, rate = rows_by_source[source], target / (sizes[source] or 1)
        assert (
            {row.source_size for row in rows}
            == {sum(row.size for row in rows)}
            == {sizes[source]}
        )
        assert all(
            row.target == pytest.approx(target) and row.taken == row.size * row.copies
            for row in rows
        )
        assert all(
            math.floor(rate) <= row.copies <= math.ceil(rate) <= 3 for row in rows
        )
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_query_meets_source_targets_without_python_udfs(
    spark, learnable_dir, documents
):
    plan_df = queries.source_mix(spark, learnable_dir)
    assert not any(
        keyword in final_plan(plan_df) for keyword in ("Python", "Pandas", "Arrow")
    )
    assert_mixing_invariants(
        plan_df.collect(), [(doc["source"], doc["text"]) for doc in documents]
    )


def test_skewed_source_sampling_is_independent_of_partitioning(frame, settings):
    rows = [
        (n, f"s{n % 7}" if n % 3 else "s2", "w " * (1 + n % 40 if n % 2 else 9))
        for n in range(900)
    ]
    docs_df = frame("doc_id long, source string, text string", rows)
    plan = mixing_plan(docs_df, (5, 2, 1)).collect()
    assert_mixing_invariants(plan, [row[1:] for row in rows])
    settings({"spark.sql.shuffle.partitions": "3"})
    mixed_rows = mix_sources(docs_df.repartition(5), (5, 2, 1)).collect()
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        {row.doc_id: row.copies for row in plan}
    )


@pytest.mark.parametrize("broadcast_ids", [skew.BROADCAST_IDS, 0])
def test_mix_matches_reference_systematic_sample(
    frame, settings, monkeypatch, broadcast_ids
):
    def seeded_hash(purpose, key):
        """Reproduce Spark's xxhash64, which uses the previous hash as the seed for each value."""
        return xxhash.xxh64_intdigest(
            key, xxhash.xxh64_intdigest(f"mixing {purpose}/13".encode(), 42)
        )

    monkeypatch.setattr(skew, "BROADCAST_IDS", broadcast_ids)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(n, f"s{n * n % 11}", 1 + n % 17) for n in range(500)]
    sizes = Counter()
    expected = Counter()
    for _, source, size in rows:
        sizes[source] += size
    for source, target in expected_targets(sizes).items():
        sorted_docs = sorted(
            (size, seeded_hash("order", n.to_bytes(8, "little")) ^ 2**63, n)
            for n, s, size in rows
            if s == source
        )
        offset = (seeded_hash("offset", source.encode()) >> 11) / 2**53
        rate = target / sizes[source]
        for index, (*_, doc_id) in enumerate(sorted_docs):
            expected[doc_id] = math.floor(offset + (index + 1) * rate) - math.floor(
                offset + index * rate
            )

    docs_df = frame(
        "doc_id long, source string, text string",
        [(n, source, "w " * size) for n, source, size in rows],
    )
    mixed_df = mix_sources(docs_df, (5, 2, 1))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    assert ("hashpartitioning" in final_plan(mixed_df)) == (broadcast_ids == 0)


def test_source_targets_with_named_weights_and_budget_exceeding_caps(frame):
    sources_df = frame(
        "source string, source_size long",
        [("a", 10), ("b", 100), (None, 100), ("unnamed", 90)],
    )
    weights = {"a": 2, "b": 1, None: 2}
    assert to_sorted_tuples(source_targets(sources_df, weights), "target") == [
        (0,),
        (30,),
        (90,),
        (180,),
    ]
    assert to_sorted_tuples(source_targets(sources_df, weights, share=9), "target") == [
        (0,),
        (30,),
        (300,),
        (300,),
    ]
    with pytest.raises(ValueError):
        source_targets(sources_df, [1, -1])


def test_handles_edge_case_rows(awkward_docs):
    plan = mixing_plan(awkward_docs, (5, 2, 1)).collect()
    assert_mixing_invariants(
        plan, [(source, text) for _, text, _, source, _ in EDGE_CASE_ROWS]
    )
    mixed_rows = rows_of(mix_sources(awkward_docs, (5, 2, 1)))
    assert len(mixed_rows) == sum(row.copies for row in plan) and set(
        mixed_rows
    ) <= set(rows_of(awkward_docs))


def test_handles_empty_input(no_docs):
    assert mixing_plan(no_docs, (5, 2, 1)).collect() == []
