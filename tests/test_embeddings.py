import numpy as np
import pytest

from respframe import Embedding, Vocabulary
from respframe.plans import genes_sql, training
from respframe.sources.annotations import build_rename_map
from tests.comparison import run_sql, to_sorted_tuples

VECTORS_SCHEMA = "symbol string, vector array<float>"


def reference_pca_scores(
    vectors: dict[str, list[float]], n_components: int
) -> dict[str, np.ndarray]:
    """Compute reference PCA scores with a brute-force SVD of the full standardised matrix."""
    matrix = np.array(list(vectors.values()), float)
    matrix = (matrix - matrix.mean(0)) / np.where(
        np.ptp(matrix, axis=0) > 0, matrix.std(0), 1
    )
    components = np.linalg.svd(matrix, full_matrices=False)[2][:n_components]
    components *= np.sign(
        [component[np.abs(component).argmax()] for component in components]
    )[:, None]
    return {
        symbol: row * (symbol != "Control")
        for symbol, row in zip(vectors, matrix @ components.T)
    }


def query_vectors(duck, query):
    return {
        row["symbol"].removeprefix("CRISPR-KO_"): row["vector"]
        for row in run_sql(duck, query).to_pylist()
    }


def test_zero_variance_components_have_zero_scores(frame):
    embedding = Embedding(
        frame(VECTORS_SCHEMA, [("A", [1e6, 0.1, 1.0]), ("B", [1e6 + 2, 0.1, 3.0])])
    )
    sqrt2 = 2**0.5
    scores = [vector for _, vector in to_sorted_tuples(embedding.reduced(4).table)]
    np.testing.assert_allclose(scores, [[-sqrt2, 0, 0, 0], [sqrt2, 0, 0, 0]])
    assert Embedding(frame(VECTORS_SCHEMA, [])).reduced(2).verified().table.isEmpty()


def test_tree_features(spark, data_dir, duck):
    scores = reference_pca_scores(query_vectors(duck, genes_sql.PATHWAY_MEMBERSHIP), 20)
    scores = {f"CRISPR-KO_{symbol}": vector for symbol, vector in scores.items()}
    responses_df = spark.read.parquet(f"{data_dir}/responses.parquet").drop("value")
    rows = (
        training.tree_features(spark, data_dir).join(responses_df, "row_id").collect()
    )
    contexts = sorted({row.context for row in rows})
    pooled = [
        np.mean(
            [
                scores.get(symbol, np.zeros(20))
                for symbol in row.perturbation.split("+")
            ],
            0,
        )
        for row in rows
    ]
    np.testing.assert_allclose(
        [row.perturbation_vector for row in rows], pooled, atol=1e-4
    )
    assert np.any(pooled)
    assert all(
        row.context_vector == [float(context == row.context) for context in contexts]
        for row in rows
    )
    readouts = {(row.readout, tuple(row.readout_vector)) for row in rows}
    assert len(readouts) == len(dict(readouts)) == len(set(dict(readouts).values()))
    assert all(
        len(vector) == 20 and max(map(abs, vector)) <= 1 for _, vector in readouts
    )


@pytest.mark.parametrize(
    ("second_row", "fault"),
    [
        (("A", [2.0]), "repeated symbols"),
        ((None, [2.0]), "missing symbols"),
        (("B", [None]), "non-finite"),
        (("B", [float("nan")]), "non-finite"),
        (("B", None), "non-finite"),
        (("B", [1.0, 2.0]), "vector length"),
    ],
)
def test_rejects_invalid_embeddings(frame, second_row, fault):
    with pytest.raises(ValueError, match=fault):
        Embedding(frame(VECTORS_SCHEMA, [("A", [1.0]), second_row])).verified()


def test_strict_encoding_rejects_out_of_vocabulary_symbols(spark, frame):
    embedding = Embedding(frame(VECTORS_SCHEMA, [("A", [1.0]), ("B", [2.0])]))
    vocabulary = Vocabulary.from_symbols(spark, perturbation=["B"])
    assert to_sorted_tuples(embedding.encoded(vocabulary)) == [(1, "B", [2])]
    with pytest.raises(ValueError, match="1 symbols"):
        embedding.encoded(vocabulary, strict=True)


def test_rename_rules(frame):
    lines = [
        "symbol\tlocus_type\talias_symbol\tprev_symbol",
        "C1orf2\tgene with protein product\tNA|OLD\t",
        "B\tpseudogene\tTWICE|TWICE|C1orf2\tOLD||",
        "C\tpseudogene\tC1ORF2\tOLD",
        "c\tpseudogene\t\t",
    ]
    numbered_lines = [("nomenclature.tsv", *line) for line in enumerate(lines, 1)]
    lines_df = frame("file_name string, line_no long, body string", numbered_lines)
    assert to_sorted_tuples(
        build_rename_map(lines_df).where("symbol != rename_to")
    ) == [
        ("C1ORF2", "C", True, False),
        ("NA", "C1orf2", False, True),
        ("OLD", "B", True, False),
        ("TWICE", "B", True, False),
    ]
    with pytest.raises(ValueError, match="upper-cased"):
        build_rename_map(lines_df, strict=True)
