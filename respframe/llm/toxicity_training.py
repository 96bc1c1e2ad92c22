"""Train a toxicity lexicon, cue weights and a logistic calibration curve on a bounded sample of labelled documents.

Spark computes each word's document frequency in the toxic and clean classes. A word becomes a term if its counts,
and those of its edit-distance neighbours, are far more likely for an abusive word than for an ordinary one. The
calibration curve and cue weights are fitted on out-of-fold evidence.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import repeat
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from respframe.functions.arrow import to_matrix
from respframe.functions.draws import seeded_hash, seeded_uniform
from respframe.llm.lexicon import WORD_ENCODING, Trie, split_words
from respframe.llm.simhash import shingle_hashes
from respframe.llm.skew import BROADCAST_ROWS, salted_join, training_sample
from respframe.llm.texts import chunk_slices, decode_texts, map_texts, to_utf8
from respframe.llm.toxicity import (
    CUE_PATTERNS,
    DEFAULT_CUE_WEIGHTS,
    DEFAULT_COEFFICIENTS,
    Term,
    ToxicityModel,
    score_text,
    context_scores,
    features,
    logistic,
)
from respframe.operators.joins import union_all
from respframe.schema import DEFAULT_SEED
from respframe.session import (
    collect_metadata,
    materialize,
    materialize_with_metrics,
    scratch_scope,
    repartition_small_scan,
    get_shuffle_partitions,
)

_N_FOLDS = 4
# Per-word document counts, ordered by fold and then by label.
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(_N_FOLDS) for label in ("clean", "toxic")
]
_COUNTS_SCHEMA = ", ".join(
    ["word binary", *[f"{name} long" for name in _COUNT_COLUMNS]]
)
_LEXICON_SCHEMA = pa.schema(
    {
        "unseen_fold": pa.int32(),
        "word": pa.string(),
        "evidence": pa.float64(),
        "misspelled": pa.float64(),
    }
)
_SKETCH_SIZE = 8
_TERMS_PER_BATCH = 256
_MIN_TOXIC_DOCUMENTS = 2
_MIN_EVIDENCE = 0.1
_CURVE_SHRINKAGE, _CUE_SHRINKAGE = 0.1, 1.0
# Priors: the log odds that a word is abusive, the fraction of texts containing an abusive word that are toxic,
# and the distribution of the fraction of its edit-distance neighbours that are also abusive.
_PRIOR_LOG_ODDS = -6.0
_TOXIC_FRACTION = 0.9
_RELATEDNESS_LEVELS = np.array([0.02, 0.25, 0.6, 0.95])
_RELATEDNESS_PRIOR = np.array([0.05, 0.1, 0.2, 0.65])


def _minhash_sketches(texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts.to_pylist():
        hashes = np.concatenate([np.empty(0, np.uint64), *shingle_hashes(text, 3)])
        yield np.unique(hashes.view(np.int64))[:_SKETCH_SIZE]


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicate texts so that a frequently copied toxic text does not turn all its words into terms."""
    sketches = sample.select(
        "key",
        "toxic",
        map_texts(_minhash_sketches, "text", "array<long>").alias("hashes"),
    )
    hashes = materialize(
        sketches.select("key", "toxic", F.explode("hashes").alias("hash"))
    )
    min_keys = hashes.groupBy("hash", "toxic").agg(F.min("key").alias("first"))
    is_duplicate = (F.col("key") > F.col("first")).cast("int")
    overlap = (
        salted_join(hashes, min_keys, ["hash", "toxic"], "key")
        .groupBy("key")
        .agg(F.avg(is_duplicate).alias("share"))
    )
    return sample.join(
        F.broadcast(materialize(overlap.where("share > 0.5").select("key"))),
        "key",
        "anti",
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Return (key, fold, toxic, text) for at most `limit` doc_ids. The limit also bounds both broadcast joins."""
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = training_sample(
        doc_labels, seeded_uniform(seed, "toxicity sample", "doc_id"), limit
    )
    texts = docs.select("doc_id", to_utf8("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    key = seeded_hash(seed, "toxicity folds", "doc_id")
    return _drop_near_duplicates(
        materialize(
            texts.select(
                key.alias("key"), F.pmod(key, _N_FOLDS).alias("fold"), "toxic", "text"
            )
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            rows = batch[chunk]
            column_index = 2 * np.asarray(rows["fold"]) + np.asarray(rows["toxic"])
            for words in split_words(decode_texts(rows["text"])):
                n_distinct = len(words.distinct)
                row, index = np.divmod(
                    pa.array(words.row * n_distinct + words.index).unique().to_numpy(),
                    n_distinct,
                )
                counts = np.bincount(
                    column_index[row] * n_distinct + index,
                    minlength=len(_COUNT_COLUMNS) * n_distinct,
                )
                yield pa.record_batch(
                    [words.distinct, *counts.reshape(len(_COUNT_COLUMNS), n_distinct)],
                    ["word", *_COUNT_COLUMNS],
                )


def _match_vocabulary(
    batches: Iterator[pa.RecordBatch], candidates: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    trie = None
    encoded_candidates = pa.array(
        [word.encode(WORD_ENCODING) for word in candidates], pa.binary()
    )
    for batch in batches:
        trie = trie or Trie(candidates)
        index, term, _ = trie.match(batch["word"])
        matches = batch.take(index).append_column("term", pa.array(term))
        yield matches.append_column(
            "is_itself", pc.equal(matches["word"], encoded_candidates.take(term))
        )


def _document_log_ratios(totals: np.ndarray) -> np.ndarray:
    """Return the abusive-word log-likelihood ratios per clean and per toxic document, given vocabulary `totals`."""
    base_rate = min((totals[1] + 1) / (totals.sum() + 2), 0.8)
    return np.log(
        [(1 - _TOXIC_FRACTION) / (1 - base_rate), _TOXIC_FRACTION / base_rate]
    )


def _estimate_term_evidence(
    matches: pa.Table, counts: np.ndarray, log_ratios: np.ndarray
) -> Iterator[tuple[str, float, float | None]]:
    """Estimate each candidate term's evidence from the (clean, toxic) `counts` of its exact and fuzzy `matches`.

    Yields (word, evidence, misspelled) for accepted candidates and (word, evidence, None) for their neighbours.
    """
    words = matches["word"].to_numpy()
    is_exact = matches["is_itself"].to_numpy()
    candidates, term = np.unique(matches["term"].to_numpy(), return_inverse=True)
    support = np.clip(counts @ log_ratios, -50, 50)
    is_fuzzy = ~is_exact & counts.any(axis=1)
    exact_support = np.full(len(candidates), -np.inf)
    eligible = is_exact & (counts[:, 1] >= _MIN_TOXIC_DOCUMENTS)
    exact_support[term[eligible]] = support[eligible]

    log_abusive = np.log(_RELATEDNESS_LEVELS) + support[is_fuzzy, None]
    log_mixture = np.logaddexp(log_abusive, np.log1p(-_RELATEDNESS_LEVELS))
    log_joint = np.tile(np.log(_RELATEDNESS_PRIOR), (len(candidates), 1))
    np.add.at(log_joint, term[is_fuzzy], log_mixture)
    fuzzy_support = np.logaddexp.reduce(log_joint, axis=1)
    posterior = np.exp(log_joint - fuzzy_support[:, None])
    # Abusive neighbours can raise a word's prior to at most 0.5; further evidence must come from its own counts.
    evidence = _threshold_evidence(
        logistic(exact_support + np.minimum(_PRIOR_LOG_ODDS + fuzzy_support, 0))
    )
    misspelled = _threshold_evidence(
        evidence * (posterior * _RELATEDNESS_LEVELS).sum(axis=1)
    )
    is_accepted = evidence[term] > 0
    accepted_terms = term[is_exact & is_accepted]
    yield from zip(
        words[is_exact & is_accepted],
        evidence[accepted_terms],
        misspelled[accepted_terms],
    )

    inherited = evidence[term[is_fuzzy]] * (
        posterior[term[is_fuzzy]] * np.exp(log_abusive - log_mixture)
    ).sum(axis=1)
    yield from zip(
        words[is_fuzzy & is_accepted],
        _threshold_evidence(inherited)[is_accepted[is_fuzzy]],
        repeat(None),
    )


def _threshold_evidence(evidence: np.ndarray) -> np.ndarray:
    return np.where(evidence < _MIN_EVIDENCE, 0, evidence)


def _estimate_evidence_per_fold(matches: pa.Table, log_ratios: np.ndarray) -> pa.Table:
    matches = matches.sort_by([("term", "ascending"), ("word", "ascending")])
    counts = np.stack(
        [matches[name].to_numpy() for name in _COUNT_COLUMNS], axis=1
    ).reshape(len(matches), _N_FOLDS, 2)
    entries = [
        dict(zip(_LEXICON_SCHEMA.names, (holdout_fold, *entry)))
        for holdout_fold in range(_N_FOLDS + 1)
        for entry in _estimate_term_evidence(
            matches,
            counts[:, np.arange(_N_FOLDS) != holdout_fold].sum(axis=1),
            log_ratios,
        )
    ]
    return pa.Table.from_pylist(entries, _LEXICON_SCHEMA)


def _fit_lexicons(sample: DataFrame) -> list[ToxicityModel]:
    """Fit one lexicon per held-out fold, then one on all folds, without collecting the full vocabulary."""
    n_clean, n_toxic = (
        reduce(add, map(F.col, _COUNT_COLUMNS[label::2])) for label in (0, 1)
    )
    counts_by_word = sample.mapInArrow(_count_words, _COUNTS_SCHEMA).groupBy("word")
    vocabulary, totals = materialize_with_metrics(
        counts_by_word.agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS]),
        clean=F.sum(n_clean),
        toxic=F.sum(n_toxic),
    )
    log_ratios = _document_log_ratios(
        np.array([totals["clean"] or 0, totals["toxic"] or 0])
    )
    support = n_clean * float(log_ratios[0]) + n_toxic * float(log_ratios[1])
    decoded_word = F.decode("word", WORD_ENCODING)
    eligible = vocabulary.where(
        (n_toxic >= _MIN_TOXIC_DOCUMENTS)
        & (support > 0)
        & decoded_word.rlike(r"^[\p{L}\p{M}]+$")
    )
    candidates = sorted(
        word
        for (word,) in collect_metadata(
            eligible.select(decoded_word), "candidate terms"
        )
    )

    match = partial(_match_vocabulary, candidates=candidates)
    matches = repartition_small_scan(vocabulary).mapInArrow(
        match, f"{_COUNTS_SCHEMA}, term long, is_itself boolean"
    )
    n_batches = max(
        get_shuffle_partitions(sample.sparkSession), len(candidates) // _TERMS_PER_BATCH
    )
    batches = matches.withColumns(
        {"word": decoded_word, "batch": F.col("term") % n_batches}
    ).groupBy("batch")
    scored = batches.applyInArrow(
        lambda table: _estimate_evidence_per_fold(table, log_ratios),
        from_arrow_schema(_LEXICON_SCHEMA),
    )
    # If a word fuzzy-matches several terms, keep the highest evidence.
    entries = scored.groupBy("unseen_fold", "word", "misspelled").agg(
        F.max("evidence").alias("evidence")
    )

    lexicons = [
        ToxicityModel([], cue_weights=[0.0] * len(DEFAULT_CUE_WEIGHTS))
        for _ in range(_N_FOLDS + 1)
    ]
    for entry in entries.toArrow().sort_by("word").to_pylist():
        lexicon = lexicons[entry["unseen_fold"]]
        if entry["misspelled"] is None:
            lexicon.known_words[entry["word"]] = entry["evidence"]
        else:
            lexicon.terms.append(
                Term(entry["word"], entry["evidence"], entry["misspelled"])
            )
    return lexicons


def _fit_logistic_curve(
    pattern_evidence: np.ndarray, n_words: np.ndarray, toxic: np.ndarray
) -> list[tuple[float, ...]]:
    """Fit the logistic coefficients and cue weights from each text's evidence per pattern in `CUE_PATTERNS`.

    Both are fitted jointly by Gauss-Newton and shrunk towards their defaults. Unobserved cues keep their defaults.
    """
    prior = np.array([*DEFAULT_COEFFICIENTS, *DEFAULT_CUE_WEIGHTS.values()])
    n_coefs = len(DEFAULT_COEFFICIENTS)
    shrinkage = np.repeat(
        [_CURVE_SHRINKAGE, _CUE_SHRINKAGE], [n_coefs, len(DEFAULT_CUE_WEIGHTS)]
    )

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the regularized loss and the next Gauss-Newton step at `weights`."""
        weighted = pattern_evidence * context_scores(weights[n_coefs:])
        evidence = weighted.sum(axis=1)
        inputs = features(evidence, n_words)
        logits = inputs @ weights[:n_coefs]
        evidence_grad = weights[1] / (1 + evidence) + weights[2] / (
            1 + n_words / 100 + evidence
        )
        jacobian = np.hstack(
            [inputs, evidence_grad[:, None] * (weighted @ CUE_PATTERNS)]
        )
        probs = logistic(logits)
        hessian = (jacobian.T * probs * (1 - probs)) @ jacobian + np.diag(shrinkage)
        step = np.linalg.solve(
            hessian, (toxic - probs) @ jacobian - shrinkage * (weights - prior)
        )
        loss = (
            np.sum(np.logaddexp(0, logits) - toxic * logits)
            + shrinkage @ (weights - prior) ** 2 / 2
        )
        return loss, step / max(1, np.abs(step).max())

    weights, (loss, step) = prior, compute_loss_and_step(prior)
    while np.abs(step).max() > 1e-4:
        if (candidate := compute_loss_and_step(weights + step))[0] < loss:
            weights, (loss, step) = weights + step, candidate
        else:
            step = step / 2
    return [tuple(part.tolist()) for part in np.split(weights, [n_coefs])]


def _evidence_by_pattern(hits: Column) -> Column:
    def sum_evidence(pattern: Column) -> Column:
        return F.aggregate(
            F.filter(hits, lambda hit: hit.cues == pattern).evidence,
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    return F.transform(F.sequence(F.lit(0), F.lit(len(CUE_PATTERNS) - 1)), sum_evidence)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit a toxicity model on `docs` (doc_id, text) and `labels` (doc_id, toxic).

    Uses the full text of at most `max_documents` labelled ids. Every word that meets the evidence threshold becomes a
    term, with no limit on term count or length. Label rows containing a null are dropped, and conflicting labels for
    an id resolve to toxic. With no toxic examples (e.g. either input is empty), the model classifies nothing as toxic.
    """
    if not 0 < max_documents <= BROADCAST_ROWS:
        raise ValueError(f"max_documents must be from 1 to {BROADCAST_ROWS}")
    with scratch_scope(docs.sparkSession):
        sample = _sample_labelled_docs(docs, labels, max_documents, seed)
        *fold_models, lexicon = _fit_lexicons(sample)
        out_of_fold = union_all(
            sample.where(F.col("fold") == fold)
            .select("key", "toxic", score_text("text", model).alias("found"))
            .select(
                "key",
                "toxic",
                "found.n_words",
                _evidence_by_pattern(F.col("found.hits")).alias("evidence"),
            )
            for fold, model in enumerate(fold_models)
        )
        scored = (
            out_of_fold.orderBy(*out_of_fold.columns).limit(max_documents).toArrow()
        )
    pattern_evidence = to_matrix(scored["evidence"], len(CUE_PATTERNS))
    coefficients, cue_weights = _fit_logistic_curve(
        pattern_evidence, scored["n_words"].to_numpy(), scored["toxic"].to_numpy()
    )
    return replace(lexicon, coefficients=coefficients, cue_weights=cue_weights)
