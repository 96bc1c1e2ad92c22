"""All credentials here are made up for the tests."""

import hashlib
import random
import re
import string
import sysconfig
from pathlib import Path

import pyspark
import pytest

from respframe.llm import queries
from respframe.llm.markov import RandomnessModel
from respframe.llm.secret_scan import (
    generate_labelled_tokens,
    scan_secrets,
    extract_source_identifiers,
)
from tests.llm.helpers import LONG_TEXT

PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, learnable_dir):
    return RandomnessModel.fit(
        generate_labelled_tokens(
            queries.read_documents(spark, learnable_dir).where("doc_id < 700")
        )
    )


def test_held_out_accuracy(model, documents):
    rng = random.Random(0)
    words = [
        word
        for doc in documents
        if doc["doc_id"] >= 700
        for word in re.findall(r"\b[a-z]{2,}\b", doc["text"])
    ]
    identifiers = [rng.choice("_-").join(rng.sample(words, 4)) for _ in range(500)]
    identifiers += [
        "".join(word.title() for word in rng.sample(words, 4)) for _ in range(500)
    ]
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    )
    secrets = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 40)))
        for _ in range(1000)
    ]
    assert (model.log_ratio(identifiers) < model.threshold).mean() >= 0.995
    assert (model.log_ratio(secrets) >= model.threshold).mean() >= 0.98


def test_flags_random_keys_but_not_unseen_identifiers(frame, model):
    sources = [
        *Path(pyspark.__file__).parent.glob("ml/*.py"),
        *Path(sysconfig.get_path("stdlib")).glob("[a-m]*/*.py"),
    ]
    defined = {
        name
        for path in sources
        for name in re.findall(r"(?:def|class) (\w{16,})", path.read_text("latin-1"))
    }
    identifiers = sorted(defined - set(extract_source_identifiers()))
    rng = random.Random(1)
    letters = string.ascii_letters
    digits = string.digits
    alphabets = (letters + digits + "-_", string.ascii_lowercase + digits, letters)
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(16, 48)))
        for _ in range(1000)
    ]
    scanned = scan_secrets(frame("text string", zip(identifiers + keys)), model)
    flagged = {row.text for row in scanned.collect() if row.secrets}
    assert len(identifiers) > 500 and len(flagged & set(identifiers)) < 0.01 * len(
        identifiers
    )
    assert len(flagged & set(keys)) >= 0.95 * len(keys)


def test_detects_secrets_at_end_of_long_text(frame, model):
    secrets = ["password=hunter22", "xK9mQ2vL8pR4tZ7wB3nY6c"]
    (row,) = scan_secrets(
        frame("text string", [(" ".join([LONG_TEXT] * 6 + secrets),)]), model
    ).collect()
    assert [row.text[start:end] for _, start, end in row.secrets] == secrets


def test_model_spans_are_added_to_regex_matches(frame, model):
    texts = [
        "😀 Api_Key' : 'abc.def' and secret: token = abcdefgh",
        "TOKEN=" + "0123456789abcdef" * 2 + " xAKIA" + "Q7" * 8 + " AKIA" + "Q" * 15,
        "ſecret=abcdefgh passwd=short " + "a" * 23 + " G" + "a" * 24,
        "é key xK9mQ2vL8pR4tZ7wB3nY6c here",
        "4111111111111111 ================ aaaaaaaaaaaaaaaaa the_the_and_that_with",
    ]
    scanned = (
        scan_secrets(frame("doc_id long, text string", enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    expected_model_spans = [[], [], [], [("random", 6, 28)], []]
    for row, model_spans in zip(scanned, expected_model_spans, strict=True):
        assert (
            list(map(tuple, row.secrets)) == find_pattern_spans(row.text) + model_spans
        )


@pytest.mark.parametrize("separator", "/_-")
def test_detects_key_embedded_between_words(frame, model, documents, separator):
    words = [
        word
        for doc in documents[:20]
        for word in re.findall(r"\b[a-z]{3,}\b", doc["text"])
    ][:16]
    key = "xK9mQ2vL8pR4tZ7wB3nY6c"
    text = separator.join([*words[:12], key, *words[12:]])
    assert model.log_ratio([text])[0] < model.threshold
    (row,) = scan_secrets(frame("text string", [(text,)]), model).collect()
    assert [(kind, text[start:end]) for kind, start, end in row.secrets] == [
        ("random", key)
    ]


def test_query_matches_reference_patterns(spark, learnable_dir, documents):
    rows_by_id = {
        row.doc_id: row
        for row in queries.secret_findings(spark, learnable_dir).collect()
    }
    assert len(rows_by_id) == len(documents) and any(
        row.spans for row in rows_by_id.values()
    )
    for doc in documents:
        spans, row = find_pattern_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        expected = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(s[0] == kind for s in spans) for kind, *_ in PATTERNS
        ]
    assert sum("random" in row.spans for row in rows_by_id.values()) <= 0.005 * len(
        rows_by_id
    )


def test_edge_case_rows_and_empty_input(awkward_docs, no_docs):
    for docs in (awkward_docs, no_docs):
        scanned = (
            scan_secrets(docs, RandomnessModel.fit(generate_labelled_tokens(docs)))
            .select("secrets")
            .collect()
        )
        assert scanned == [([],)] * docs.count()
