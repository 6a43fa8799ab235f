"""Five-stage pipeline that turns raw documents into token ids for a training data mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All but the last preserve the ``documents`` schema. Each stage's output is checkpointed as Parquet under
``spark.checkpoint.dir`` and read by the next, so executor loss never forces a completed stage to rerun.

Run it with ``spark-submit corpus_pipeline.py <data_dir> <destination>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from fraudsieve.llm.byte_pairs import encode_documents
from fraudsieve.llm.exact_dedup import drop_duplicates
from fraudsieve.llm.frames import stored
from fraudsieve.llm.mixing import apply_mix, plan_mix
from fraudsieve.llm.near_dedup import drop_near_duplicates
from fraudsieve.llm.quality_rules import drop_low_quality
from fraudsieve.llm.queries import (
    MIX_WEIGHTS,
    RANKS_FILENAME,
    read_table,
    resolve_tokenizer_path,
)
from fraudsieve.session import build_session
from fraudsieve.sources.tables import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts are dropped as too short."""
    return drop_low_quality(docs)


def keep_one_of_each_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping a single row with the largest id."""
    return drop_duplicates(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting one row each time a document is sampled."""
    return apply_mix(docs, plan_mix(docs, MIX_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row into ``doc_id``, ``n_tokens`` and ``ids`` (little-endian uint32, empty if there is no text).

    ``decoded_sha256`` is the digest of the decoded ids, for verifying them against the source text.
    """
    encoded = encode_documents(
        docs, resolve_tokenizer_path(RANKS_FILENAME), round_trip=True
    )
    return encoded.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_of_each_text),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. An empty table gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("destination", help="where to write the token ids, as Parquet")
    arguments = parser.parse_args()
    write_table(run(build_session(), arguments.data_dir), arguments.destination)
