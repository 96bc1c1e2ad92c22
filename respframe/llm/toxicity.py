"""Toxicity scoring based on fuzzy lexicon matching and the context of each match.

Each word that matches a term contributes evidence: the likelihood that it is abusive, times a score for its context
window. The context score has one weight per cue found in the window, such as quotation marks or direct address. A
logistic model maps the total and the density of evidence to the text's score. `toxicity_training` fits the lexicon,
the cue weights and the logistic coefficients on labelled data.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from respframe.functions import ColumnLike
from respframe.llm.lexicon import WORD_ENCODING, Trie, split_words
from respframe.llm.texts import decode_texts, map_texts

THRESHOLD = 0.5
# The intercept and the weights of `features` for an untrained model.
DEFAULT_COEFFICIENTS = (-4.0, 2.0, 4.0)
# The context cues and the log of each cue's multiplier for an untrained model.
DEFAULT_CUE_WEIGHTS = {
    "quoted": -1.4,
    "reported": -0.9,
    "mentioned": -0.9,
    "addressed": 0.4,
}
CUE_PATTERNS = (
    np.arange(1 << len(DEFAULT_CUE_WEIGHTS))[:, None]
    >> np.arange(len(DEFAULT_CUE_WEIGHTS))
    & 1
)

_QUOTE_WINDOW, _CUE_WINDOW = 160, 40
_OPENING_QUOTE = re.compile(
    r"""(?:(?<![^\s(\[])["'‘](?!\s)|(?<!\w)“|[„«])(?:(?!['’]\W)[^"“”„«»\n])*\Z"""
)
_CLOSING_QUOTE = re.compile(r"""[^"“”„«»\n]*?(?:(?<!\s)["'’“”](?!\w)|»)""")
_BLOCK_QUOTE = re.compile(r"(?m)^>[^\n]*\Z")
# Reporting verbs, nouns that introduce a term, and second-person words in English, German, French and Spanish.
# A verb's scope extends to the end of its sentence, and a noun's to the end of its clause.
_REPORTED_SPEECH = re.compile(
    r"(?i)\b(?:said|says|wrote|called|quoted?|sagte|schrieb|nannte|disait|écrit|traité|dijo|escribió|llamó)\b[^.!?]*\Z"
)
_TERM_MENTION = re.compile(
    r"(?i)\b(?:words?|terms?|slurs?|insults?|wort|mots?|palabras?)\b[^.!?,;]*\Z"
)
_DIRECT_ADDRESS = re.compile(
    r"(?i)\b(?:you|your|yourself|bist|seid|dich|deine?|toi|vous|tu|eres|tú|usted)\b"
)


class Term(NamedTuple):
    """A lower-case lexicon word, with the evidence for an exact match and for an unseen misspelling."""

    word: str
    evidence: float = 1.0
    misspelled: float = 0.8


class TermMatch(NamedTuple):
    """A word that matches a lexicon term. Its `evidence` is scaled by the context score of its `cues`."""

    start: int
    end: int
    term: str
    edits: int
    evidence: float
    cues: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, evidence overrides (often zero) for known near matches, logistic coefficients and cue weights."""

    terms: Sequence[Term]
    known_words: dict[str, float] = field(default_factory=dict)
    coefficients: Sequence[float] = DEFAULT_COEFFICIENTS
    cue_weights: Sequence[float] = tuple(DEFAULT_CUE_WEIGHTS.values())

    @classmethod
    def from_words(
        cls, blocklist: Iterable[str], allowlist: Iterable[str] = ()
    ) -> "ToxicityModel":
        """Build an untrained model from word lists. Words in `allowlist` are never treated as misspellings."""
        terms = [
            Term(word) for word in sorted({word.lower() for word in blocklist} - {""})
        ]
        return cls(terms, {word.lower(): 0.0 for word in allowlist})


def detect_context_cues(text: str, start: int, end: int) -> int:
    """Return a bitmask of the cues found around `text[start:end]`, which is also a row index into `CUE_PATTERNS`."""
    quote_start = max(0, start - _QUOTE_WINDOW)
    cue_start = max(0, start - _CUE_WINDOW)
    in_quotes = _CLOSING_QUOTE.match(
        text, end, end + _QUOTE_WINDOW
    ) and _OPENING_QUOTE.search(text, quote_start, start)
    cue_matches = (
        in_quotes or _BLOCK_QUOTE.search(text, quote_start, start),
        _REPORTED_SPEECH.search(text, cue_start, start),
        _TERM_MENTION.search(text, cue_start, start),
        _DIRECT_ADDRESS.search(text, cue_start, end + _CUE_WINDOW),
    )
    return sum(1 << bit for bit, cue in enumerate(cue_matches) if cue)


def context_scores(cue_weights: Sequence[float]) -> np.ndarray:
    """Return the evidence multiplier for each cue combination in `CUE_PATTERNS`."""
    return np.exp(CUE_PATTERNS @ cue_weights)


def features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build one feature row per text: an intercept, log total evidence and log evidence density per hundred words."""
    return np.stack(
        [
            np.ones(len(evidence)),
            np.log1p(evidence),
            np.log1p(evidence / (1 + n_words / 100)),
        ],
        axis=1,
    )


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class _ToxicityScorer:
    """Scores chunks of texts, building the trie once per task."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._context_scores = context_scores(model.cue_weights).tolist()
        self._trie: Trie | None = None

    def _suspects(self, words: pa.Array) -> dict[int, TermMatch]:
        """Return the highest-evidence match, if any, for each distinct word, keyed by word index with `start` at 0."""
        self._trie = self._trie or Trie([term.word for term in self._model.terms])
        matches = self._trie.match(words)
        best_matches: dict[int, TermMatch] = {}
        for word_bytes, (index, term_index, edits) in zip(
            words.take(matches[0]).to_pylist(), matches.T.tolist()
        ):
            word, term = word_bytes.decode(WORD_ENCODING), self._model.terms[term_index]
            evidence = (
                self._model.known_words.get(word, term.misspelled)
                if edits
                else term.evidence
            )
            if evidence > (
                best_matches[index].evidence if index in best_matches else 0
            ) and any(map(str.isalpha, word)):
                best_matches[index] = TermMatch(
                    0, len(word), term.word, edits, evidence
                )
        return best_matches

    def __call__(
        self, chunk: pa.Array
    ) -> list[tuple[float, float, int, list[TermMatch]]]:
        texts = decode_texts(chunk)
        hits: list[list[TermMatch]] = [[] for _ in texts]
        n_words = np.zeros(len(texts), np.int64)
        for words in split_words(texts):
            n_words += np.bincount(words.row, minlength=len(texts))
            best_matches = self._suspects(words.distinct)
            is_hit = np.isin(
                words.index, np.array(list(best_matches), np.int32), kind="table"
            )
            for index, row, start in np.stack(
                [words.index[is_hit], words.row[is_hit], words.start[is_hit]], 1
            ).tolist():
                _, length, term, edits, evidence, _ = best_matches[index]
                cues = detect_context_cues(texts[row], start, start + length)
                hits[row].append(
                    TermMatch(
                        start,
                        start + length,
                        term,
                        edits,
                        evidence * self._context_scores[cues],
                        cues,
                    )
                )
        totals = np.array(
            [sum(hit.evidence for hit in text_hits) for text_hits in hits], np.float64
        )
        scores = logistic(
            (features(totals, n_words) * self._model.coefficients).sum(axis=1)
        )
        return list(zip(scores.tolist(), totals.tolist(), n_words.tolist(), hits))


def score_text(text: ColumnLike, model: ToxicityModel) -> Column:
    """Return a struct with the full text's toxicity score (0 to 1), total evidence, word count and lexicon hits."""
    hit_ddl = "struct<start: long, end: long, term: string, edits: int, evidence: double, cues: int>"
    return map_texts(
        _ToxicityScorer(model),
        text,
        f"score double, evidence double, n_words long, hits array<{hit_ddl}>",
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the `score_text` struct to `docs` as `toxicity`, replacing any existing column of that name.

    The score depends only on the text, which is never truncated, so duplicate rows get the same score. Null and empty
    texts score the same as a text without hits. Empty input produces an empty result.
    """
    return docs.withColumn("toxicity", score_text("text", model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows whose `score_toxicity` score is at or above `threshold`, leaving the remaining rows unchanged."""
    return docs.where(score_text("text", model)["score"] < F.lit(threshold))
