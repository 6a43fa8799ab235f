"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from fraudsieve.llm.mixing import apply_mix, plan_mix
from tests.llm import brute_force
from tests.llm.corpus import documents, to_row_multiset
from tests.support import CLUSTER_LIKE_CONFIG, collect_as_dict, to_pandas, settings


def make_corpus(spark, sizes_by_source):
    rows = [
        (size, source) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        spark, [(n, "word " * size, source) for n, (size, source) in enumerate(rows)]
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Sorted by code point with nulls last, these sources get weights 1, 2, 3, 1, 2, 3.
    sizes = {
        "B": [5] * 600 + [0],
        "a": [4, 6],
        "b": [9] * 40,
        "\uff31": [0],
        "\U0001d410": [7] * 90,
        None: [3] * 150,
    }
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    targets = brute_force.mix_targets(
        totals, dict(zip(sizes, [1, 2, 3] * 2)), sum(totals.values())
    )
    assert [source for source in sizes if targets[source] == 3 * totals[source]] == [
        "a",
        "b",
        "\uff31",
        None,
    ]

    with settings(spark, CLUSTER_LIKE_CONFIG):
        plan = plan_mix(make_corpus(spark, sizes), (1, 2, 3)).collect()
    for source, doc_sizes in sizes.items():
        rows = [row for row in plan if row.source == source]
        assert [row.source_size for row in rows] == [sum(doc_sizes)] * len(doc_sizes)
        assert all(row.target == pytest.approx(targets[source]) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - targets[source]) <= max(doc_sizes) / 2
        )
        copies = {row.copies for row in rows if row.size} or {0}
        assert max(copies) - min(copies) <= 1 and max(copies) <= 3


def test_remainder_sampling_is_quality_weighted_and_deterministic(spark):
    docs = make_corpus(spark, {"web": [1] * 4_000})
    quality = lit([1.0, 4.0, 0.0, None])[(col("doc_id") % 4).cast("int")]
    plan = to_pandas(plan_mix(docs, {"web": 1}, share=0.2, quality=quality))
    sampling_rates = plan.groupby(plan.doc_id % 4).copies.mean()
    # With exponential sampling keys, 4x the weight raises the exclusion probability to the fourth power.
    assert 1 - sampling_rates[1] == pytest.approx(
        (1 - sampling_rates[0]) ** 4, abs=0.08
    )
    assert plan.taken.sum() == 800 and sampling_rates[2] == sampling_rates[3] == 0

    with settings(spark, CLUSTER_LIKE_CONFIG):
        rerun_plan = plan_mix(
            docs.repartition(5), {"web": 1}, share=0.2, quality=quality
        )
        assert collect_as_dict(rerun_plan, "doc_id", "copies") == dict(
            zip(plan.doc_id, plan.copies)
        )


def test_apply_mix_replicates_rows_as_planned_with_duplicate_input(spark):
    null_source_rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c d", None),
        (2, None, None),
    ]
    docs = documents(
        spark,
        [*null_source_rows, (1, "a b", "unwanted"), (3, "word " * 200_000, "unwanted")],
    )
    mixed_df = apply_mix(docs, plan_mix(docs, {None: 1}))
    assert mixed_df.columns == docs.columns
    assert to_row_multiset(mixed_df, "doc_id", "source", "copies") == {
        (1, None, "my copies"): 6,
        (None, None, "my copies"): 3,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    assert to_row_multiset(
        plan_mix(documents(spark, rows), (1, 2, 3)), "target", "taken"
    ) == Counter([(0, 0)] * len(rows))


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        plan_mix(documents(spark, []), weights)
