"""Predefined corpus jobs with production settings. Each takes a session and a data directory and reads full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe.llm.alignment import LinkCounts, align_documents
from respframe.llm.embedding_dedup import embedding_groups
from respframe.llm.exact_dedup import exact_groups
from respframe.llm.importance import ImportanceModel, importance_ranking
from respframe.llm.markov import RandomnessModel
from respframe.llm.mixing import mixing_plan, word_count
from respframe.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from respframe.llm.pii import derive_corpus_key, pseudonymise
from respframe.llm.secret_scan import (
    PATTERN_KINDS,
    generate_labelled_tokens,
    scan_secrets,
)
from respframe.llm.sharding import assign_shards, owner, write_shards
from respframe.llm.simhash import simhash_groups
from respframe.llm.texts import to_utf8
from respframe.llm.token_counts import TokenRollup, signed_counts
from respframe.llm.tokenizing import TokenizerFile
from respframe.llm.toxicity import THRESHOLD, ToxicityModel, score_toxicity
from respframe.llm.toxicity_training import fit_toxicity_model
from respframe.llm.warc.reading import read_warc, resolve_revisits
from respframe.llm.warc.writing import payload_digest, write_warc
from respframe.reporting import log
from respframe.session import materialize, scratch_folder, repartition_small_scan
from respframe.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
N_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
PSEUDONYM_KEY_SETTING = "spark.respframe.pseudonym.secret"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents in `data_dir`, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity_model(read_documents(spark, data_dir), labels)


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed position of each piece of `docs`, with a checksum in place of its token ids."""
    pieces = split_into_pieces(docs, TokenizerFile(TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def training_sequences(docs: DataFrame) -> DataFrame:
    """Build the sequences described by `packing_manifest`, including their token ids."""
    return assemble_sequences(
        pack_pieces(split_into_pieces(docs, TokenizerFile(TOKENIZER)))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.9, its connected component and whether to keep it."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the latest document in it, which is the one to keep."""
    return exact_groups(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the regex matches, plus all spans including model detections."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    docs = read_documents(spark, data_dir)
    return scan_secrets(
        docs, RandomnessModel.fit(generate_labelled_tokens(docs))
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(_format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its connected component at Hamming distance <= 4."""
    groups = simhash_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    scored = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("toxicity.hits").alias("n_hits"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's record type and HTML payload size and digest."""
    folder = scratch_folder(spark, "archive")
    write_warc(repartition_small_scan(read_table(spark, data_dir, "pages")), folder)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": payload_digest("payload"),
    }
    records = read_warc(spark, folder).withColumns(payload_cols)
    records = materialize(
        records.select(
            "page_id", "record_type", "record_id", "refers_to", *payload_cols
        )
    )
    return resolve_revisits(records, "page_id", *payload_cols).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mixture with source weights 5, 2, 1, 5, ..."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    return mixing_plan(materialize(sizes), SOURCE_WEIGHTS, size="size")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit all documents to a new rollup and return its totals by source, language and tokenizer version."""
    rollup = TokenRollup(spark, scratch_folder(spark, "token-rollup"))
    rollup.commit(
        signed_counts(
            TokenizerFile(TOKENIZER), inserted=read_documents(spark, data_dir)
        ),
        "initial load",
    )
    return rollup.totals()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in every document using the key configured in `PSEUDONYM_KEY_SETTING`.

    Falls back to `derive_corpus_key` if no key is configured.
    """
    docs = read_documents(spark, data_dir)
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, "").encode()
    if not key:
        log.warning(
            "%s is not set, so these pseudonyms match those of no other corpus",
            PSEUDONYM_KEY_SETTING,
        )
    docs = pseudonymise(docs, key or derive_corpus_key(docs))
    return docs.select(
        "doc_id",
        "text",
        F.size("pii").alias("n_pii"),
        _format_spans(F.col("pii")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into as few 2048-token sequences as the planner can find and return each piece's position."""
    return packing_manifest(read_documents(spark, data_dir))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if it is in the 5% sample."""
    docs = read_documents(spark, data_dir)
    return importance_ranking(
        docs, ImportanceModel.fit(docs, read_table(spark, data_dir, "benchmark"))
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight shards, read them back, and return each document's location and its shard if a ninth were added."""
    assigned_df = assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    return write_shards(assigned_df, scratch_folder(spark, "shards")).select(
        "doc_id",
        (F.length(to_utf8("text")).cast("long") + 1).alias("size"),
        F.crc32(to_utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        owner("doc_id", N_SHARDS + 1).alias("grown_shard"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document alignment statistics and link frequencies for byte-level and SentencePiece tokens."""
    aligned = align_documents(read_documents(spark, data_dir), *ALIGNED_TOKENIZERS)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = LinkCounts.of(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    ).documents()
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
