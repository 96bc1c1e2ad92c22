"""Secret detection using three regex patterns and character-level Markov models that flag long random tokens."""

import os
import re
import sysconfig
from collections.abc import Iterable, Sequence
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from respframe.functions import ColumnLike
from respframe.functions.draws import seeded_hash, seeded_uniform
from respframe.llm.markov import MIN_LENGTH, RandomnessModel
from respframe.llm.skew import training_sample
from respframe.llm.texts import decode_texts, map_texts
from respframe.schema import DEFAULT_SEED
from respframe.session import create_local_dataframe

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")
_LONG_TOKEN_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_LENGTH},}}={{0,2}}"
)
_LONG_PART_PATTERN = re.compile(rf"[A-Za-z0-9+]{{{MIN_LENGTH},}}={{0,2}}")
_MIN_DISTINCT_CHARS = 8
_COMPOUND_NAME_PATTERN = re.compile(
    r"\b(?=\w*?(?:[A-Za-z]{2}_[A-Za-z]|[a-z][A-Z][a-z]))[A-Za-z_]\w{5,63}\b", re.ASCII
)
_N_IDENTIFIER_VARIANTS = 12

Span = tuple[str, int, int]


def _find_pattern_spans(text: str, tokens: list[re.Match]) -> list[Span]:
    spans = [
        ("assign", *match.span())
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    ]
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        # These patterns can only match inside a long token.
        spans += [
            (kind, *match.span())
            for token in tokens
            for match in pattern.finditer(text, *token.span())
        ]
    return spans


def _find_random_tokens(
    tokens: list[re.Match], covered_mask: bytearray, model: RandomnessModel
) -> set[re.Match]:
    """Return the tokens that the model classifies as random, skipping those entirely within `covered_mask`."""
    # Plain numbers, separator lines and padding also differ from identifiers, but are not secrets.
    candidates = [
        token
        for token in tokens
        if covered_mask.find(0, *token.span()) >= 0
        and len(set(token[0])) >= _MIN_DISTINCT_CHARS
        and token[0].lower().islower()
    ]
    log_ratios = (
        model.log_ratio([token[0] for token in candidates]) if candidates else ()
    )
    return {
        token
        for token, log_ratio in zip(candidates, log_ratios)
        if log_ratio >= model.threshold
    }


def _find_spans(text: str, model: RandomnessModel) -> list[Span]:
    tokens = list(_LONG_TOKEN_PATTERN.finditer(text))
    spans = _find_pattern_spans(text, tokens)
    covered_mask = bytearray(len(text))
    for _, start, end in spans:
        covered_mask[start:end] = b"\1" * (end - start)
    random_tokens = _find_random_tokens(tokens, covered_mask, model)
    # Score parts separately, since ordinary words in a path or prefixed name can mask an embedded key.
    parts = [
        part
        for token in tokens
        if token not in random_tokens
        for part in _LONG_PART_PATTERN.finditer(text, *token.span())
    ]
    spans += [
        ("random", *token.span())
        for token in random_tokens | _find_random_tokens(parts, covered_mask, model)
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _scan_batch(texts: pa.Array, model: RandomnessModel) -> list[list[Span]]:
    return [_find_spans(text, model) for text in decode_texts(texts)]


def secret_spans(text: ColumnLike, model: RandomnessModel) -> Column:
    """Return all secrets in a text as an array of (kind, start, end) in code points, sorted by start and then kind.

    `assign` matches a credential name and its value of 6 or more characters, `access` a cloud access key id, and `hex`
    24 or more lower-case hex digits; spans of different kinds may overlap. `random` marks any other token of 16 or
    more characters that `model` classifies as random or, failing that, any such part of it delimited by slashes,
    hyphens or underscores. Null is treated as an empty string.
    """
    return map_texts(
        partial(_scan_batch, model=model),
        text,
        "array<struct<kind: string, start: long, end: long>>",
    )


def scan_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add or overwrite a `secrets` column containing the `secret_spans` of each row's text.

    Texts are never truncated, and null or empty texts have no spans. Duplicate rows each get their own spans. Other
    columns are unchanged. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("secrets", secret_spans("text", model))


def _choose_option(selector: Column, *options: Column) -> Column:
    return F.elt((F.pmod(selector, len(options)) + 1).cast("int"), *options)


def _synthetic_identifier(words: Column, row_seed: Column) -> Column:
    """Join `words` using one of the naming styles found in source code, file names and URLs."""
    lower = F.lower(F.array_join(words, " "))
    pascal = F.replace(F.initcap(lower), F.lit(" "))
    name = _choose_option(
        F.xxhash64(row_seed, F.lit("style")),
        pascal,
        F.concat(F.left(lower, F.lit(1)), F.substr(pascal, F.lit(2))),
        F.array_join(words, ""),
        F.upper(F.array_join(words, "")),
        F.upper(F.array_join(words, "_")),
        *[F.translate(lower, " ", separator) for separator in "_-/"],
    )
    return F.concat_ws(
        "",
        name,
        F.when(F.pmod(row_seed, 5) == 0, F.pmod(row_seed, 2039).cast("string")),
    )


def _random_string(row_seed: Column) -> Column:
    """Generate a pseudorandom string of 16 to 47 characters from an alphabet used by key generators."""
    hex_digest = F.sha2(row_seed.cast("string"), 512)
    base64 = F.base64(F.unhex(F.left(hex_digest, F.lit(114))))
    base62 = F.translate(base64, "+/", "")
    url_safe = F.translate(base64, "+/", "-_")
    encodings = (
        hex_digest,
        F.upper(hex_digest),
        base64,
        url_safe,
        base62,
        F.upper(base62),
        F.lower(base62),
    )
    return F.left(
        _choose_option(F.xxhash64(row_seed, F.lit("alphabet")), *encodings),
        (16 + F.pmod(row_seed, 32)).cast("int"),
    )


def extract_source_identifiers(
    paths: Iterable[str | os.PathLike] | None = None,
) -> list[str]:
    """Extract distinct multi-word identifiers from source files, defaulting to Python's top-level stdlib modules."""
    paths = (
        Path(sysconfig.get_path("stdlib")).glob("*.py")
        if paths is None
        else map(Path, paths)
    )
    return sorted(
        {
            name
            for path in paths
            for name in _COMPOUND_NAME_PATTERN.findall(
                path.read_text("utf-8", "replace")
            )
        }
    )


def generate_labelled_tokens(
    docs: DataFrame,
    max_documents: int = 2000,
    identifiers: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate (token, is_random) training samples for `RandomnessModel.fit` when no hand-labelled data exists.

    Negative samples come from two sources. Real `identifiers`, by default from `extract_source_identifiers`, appear
    verbatim and in other naming styles. Synthetic ones are built from the words of at most `max_documents` documents
    so that they reflect the corpus's languages. Each negative sample is paired with a generated random string.
    """
    sample = training_sample(
        docs.select("doc_id", "text"),
        seeded_uniform(seed, "secret samples", "doc_id"),
        max_documents,
    )
    redacted_text = F.regexp_replace("text", _ASSIGNMENT_PATTERN.pattern, " ")
    words = F.regexp_extract_all(
        redacted_text, F.lit(r"(?<![A-Za-z0-9])[A-Za-z][a-z]{1,31}(?![A-Za-z0-9])"), 0
    )
    synthetic_df = (
        sample.select("doc_id", words.alias("words"))
        .where(F.size("words") > 0)
        .select(
            "doc_id",
            F.expr(
                "posexplode(transform(sequence(1, size(words), 3), at -> slice(words, at, 3)))"
            ),
        )
        .select(
            F.col("col").alias("words"),
            seeded_hash(seed, "secret samples", "doc_id", "pos").alias("chance"),
        )
        .select(
            _synthetic_identifier(F.col("words"), F.col("chance")).alias("token"),
            "chance",
        )
    )

    name_rows = [
        {"name": name}
        for name in (
            extract_source_identifiers() if identifiers is None else identifiers
        )
    ]
    variant_index = F.explode(
        F.sequence(F.lit(1), F.lit(_N_IDENTIFIER_VARIANTS))
    ).alias("no")
    words = F.regexp_extract_all(
        "name", F.lit(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+"), 0
    )
    variant = F.when(F.col("no") % 3 == 0, F.col("name")).otherwise(
        _synthetic_identifier(F.col("words"), F.col("chance"))
    )
    real_df = (
        create_local_dataframe(docs.sparkSession, name_rows, "name string")
        .select("name", words.alias("words"), variant_index)
        .withColumn("chance", seeded_hash(seed, "secret samples", "name", "no"))
        .select(variant, "chance")
    )
    labelled_pair = F.stack(
        F.lit(2), "token", F.lit(False), _random_string(F.col("chance")), F.lit(True)
    )
    return synthetic_df.union(real_df).select(labelled_pair.alias("token", "is_random"))
