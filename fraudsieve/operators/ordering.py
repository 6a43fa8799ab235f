"""Exact ranks, running totals and top-k lists for groups of any size.

A window function moves a whole group into one partition, and here a group is a month or an entire
table. These operators give the same results while distributing every group across the cluster.
Group keys must not be null, and the sort key must be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from fraudsieve.sources.scratch import broadcast_if_small, checkpoint_rows

SortOrder = Sequence[Column | str]

_NUM_SALT_BUCKETS = 256


def partition_salt() -> Column:
    """Return a salt shared by all rows in a partition.

    Grouping by it first keeps each partition's partial result together, and spreads the merging of
    many partitions' results over a few hundred buckets instead of one.
    """
    return spark_partition_id() % _NUM_SALT_BUCKETS


def top_k(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1 in ``output_column``.

    Each partition is reduced to its local top rows before the shuffle.
    """

    def rank_and_limit(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(output_column, rank).filter(
            col(output_column) <= limit
        )

    partial_top_k = rank_and_limit(
        df.withColumn("_lane", partition_salt()), [*group_keys, "_lane"]
    )
    return rank_and_limit(partial_top_k.drop("_lane", output_column), group_keys)


def number_rows(
    df: DataFrame, group_keys: Sequence[str], order_by: SortOrder, output_column: str
) -> DataFrame:
    """Number each group's rows from 1 in ``output_column``. Without group keys, rows are numbered globally.

    One shuffle range-partitions the rows evenly. A row's number is its position within its
    partition plus its group's row count in the preceding partitions.
    """
    if not group_keys:
        return number_rows(
            df.withColumn("_whole", lit(True)), ["_whole"], order_by, output_column
        ).drop("_whole")
    indexed_df = checkpoint_rows(
        df.repartitionByRange(*group_keys, *order_by)
        .sortWithinPartitions(*group_keys, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    keys = [*group_keys, "_slice"]
    partition_stats = indexed_df.groupBy(*keys).agg(
        count("*").alias("_size"), F.max("_place").alias("_last")
    )
    last_row_number = F.sum("_size").over(
        Window.partitionBy(*group_keys).orderBy("_slice")
    )
    offsets = partition_stats.select(
        *keys, (last_row_number - col("_last")).alias("_shift")
    )
    joined_df = indexed_df.join(broadcast_if_small(offsets), keys)
    return joined_df.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_column)
    )


def running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: SortOrder,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>``, the sum up to and including each row, and the group's ``total_<column>``.

    Cumulative sums are computed within even range partitions, each offset by the total of the preceding ones.
    ``df`` is read twice to find the range bounds, so it should be materialized or come straight from a shuffle.
    """
    partitioned_df = checkpoint_rows(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    keys = [*group_keys, "_slice"]
    group_window = Window.partitionBy(*group_keys)
    # Prepend one offset row per group and partition, holding the preceding partitions' sums and the group's totals.
    offsets = (
        partitioned_df.groupBy(*keys)
        .agg(*(F.sum(column).alias(f"_own_{column}") for column in columns))
        .select(
            *keys,
            lit(True).alias("_opens"),
            *(
                (
                    F.sum(f"_own_{c}").over(group_window.orderBy("_slice"))
                    - col(f"_own_{c}")
                ).alias(c)
                for c in columns
            ),
            *(
                F.sum(f"_own_{column}").over(group_window).alias(f"_total_{column}")
                for column in columns
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_opens"), *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.unionByName(offsets, allowMissingColumns=True)
        # Hashing the partition ids would send several ranges to one task and leave others idle.
        .repartitionById(max(partitioned_df.rdd.getNumPartitions(), 1), "_slice")
        .select(
            *df.columns,
            "_opens",
            *(
                F.sum(column).over(running_window).alias(f"running_{column}")
                for column in columns
            ),
            *(
                first(f"_total_{column}").over(running_window).alias(f"total_{column}")
                for column in columns
            ),
        )
        .filter(isnull("_opens"))
        .drop("_opens")
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``. Aggregates map-side before the shuffle."""
    value_columns = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(df.columns)
