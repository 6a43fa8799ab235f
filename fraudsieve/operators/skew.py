"""A salted join that keeps partitions balanced when join keys are skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT_BUCKET = 32

_SALT_BUCKETS_PER_PARTITION = 8


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``skewed_df`` to a ``lookup_df`` with few rows per key, salting the hot keys.

    Rows with a hot key are assigned to salt buckets by content hash, and the matching lookup rows are
    replicated to each bucket. Only the hashes of the ``MAX_HOT_KEYS`` most frequent keys are broadcast;
    any other key accounts for less than 1 / ``MAX_HOT_KEYS`` of the rows. Pass ``counts`` (the join key
    and ``count``) to avoid recomputing the key frequencies.
    """
    counts = skewed_df.groupBy(join_key).count() if counts is None else counts
    num_partitions = int(
        skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = broadcast(
        counts.filter(col("count") > ROWS_PER_SALT_BUCKET)
        .select(xxhash64(join_key).alias("_hot"), "count")
        .orderBy(desc("count"), "_hot")
        .limit(MAX_HOT_KEYS)
        .groupBy("_hot")
        .agg(ceil(F.sum("count") / ROWS_PER_SALT_BUCKET).alias("_lanes"))
    )
    num_buckets = least(
        coalesce("_lanes", lit(1)), lit(_SALT_BUCKETS_PER_PARTITION * num_partitions)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_hot", xxhash64(join_key)).join(
            hot_keys, "_hot", "left"
        )
        return joined_df.withColumn("_lane", salt).drop("_hot", "_lanes")

    salted_df = add_salt(
        skewed_df, when(num_buckets > 1, pmod(xxhash64("*"), num_buckets)).otherwise(0)
    )
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_buckets - 1)))
    return salted_df.join(replicated_df, [join_key, "_lane"], how).drop("_lane")
