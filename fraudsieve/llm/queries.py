"""Queries that run the corpus operators with standard settings, given a SparkSession and a data directory.

Each returns one row per document or page, with digests in place of long outputs, so that runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
)

from fraudsieve.llm import archive, warc
from fraudsieve.llm.byte_pairs import encode_documents
from fraudsieve.llm.exact_dedup import find_duplicates
from fraudsieve.llm.mixing import plan_mix
from fraudsieve.llm.near_dedup import find_near_duplicates
from fraudsieve.llm.quality_classifier import score_quality, train_quality_model
from fraudsieve.llm.quality_rules import BASE_RULES, evaluate_quality_rules
from fraudsieve.llm.substring_dedup import remove_repeated_passages
from fraudsieve.llm.token_files import read_token_files, write_token_files
from fraudsieve.llm.url_filters import UrlRule, classify_urls
from fraudsieve.sources.scratch import new_scratch_folder

TOKENIZER_FILENAME = "byte_bpe_50k.json"
RANKS_FILENAME = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 2
MIX_WEIGHTS = (1, 2, 3)
QUALITY_CUTOFF = 0.3
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text, ignoring ASCII case."""
    results = find_duplicates(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each document's stream offset and token id checksum."""
    output_dir = f"{new_scratch_folder(spark, 'tokens')}/files"
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive, and whether it passes all quality rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.measure for rule in BASE_RULES])
    )
    return evaluate_quality_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and remaining text digest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop("key")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as WARC records, then read the archive back and summarise each record."""
    archive_dir = f"{new_scratch_folder(spark, 'warc')}/archive"
    archive.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    records = archive.read_archive(spark, archive_dir).select(
        warc.warc_header(col("record")).alias("header"), "payload"
    )
    return records.select(
        warc.field(col("header"), "Page-ID").cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        warc.field(col("header"), "WARC-Type").alias("record_type"),
        warc.field(col("header"), "Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and the digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, resolve_tokenizer_path(RANKS_FILENAME, tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIX_WEIGHTS).drop("key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's link graph scores."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def _is_holdout_doc() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_holdout_doc())
    )
    predicted = (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", _is_holdout_doc().alias("held_out"), "score", predicted
    )
