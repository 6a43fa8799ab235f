"""Risk models on Spark ML: four boosted-tree configs and a logistic baseline.

Trees are fitted on the actual values of all rows, with candidate split points at the quantiles of each feature.
Small training sets use Spark ML's ``GBTClassifier``. Its cost per row and tree level is too high for large
ones, which use ``operators.boosting`` with the same split points and split criterion.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    sequence,
    struct,
    when,
    xxhash64,
)

from fraudsieve.operators.boosting import (
    ROOT,
    BinnedRows,
    Tree,
    find_split_points,
    staged_margins,
)
from fraudsieve.operators.labels import is_fraud
from fraudsieve.operators.weights import ClassBalance, Weighting
from fraudsieve.schema import MODEL_FEATURES
from fraudsieve.sources.scratch import checkpoint_rows

# Sentinel below every real value, so that a single split can isolate missing values.
_MISSING = -1e18
_TASK_ROWS = 500_000
_MIN_TASKS = 4
# Up to this row count, job startup overhead dominates training time.
_FEW_ROWS = 50_000
_LEAST_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class TreeConfig:
    """Boosted-tree hyperparameters. ``min_leaf_share`` is the minimum fraction of total weight in a leaf.

    ``bins`` is the maximum number of bins per feature.
    """

    weighting: Weighting
    rounds: int = 10
    depth: int = 4
    step_size: float = 1.0
    min_leaf_share: float = 0.002
    bins: int = 256
    seed: int = 42


# Spark's trees use the first-order gradient, which is tiny when frauds have little weight, so the step size
# is 1. Class weights balance the two classes, which requires a smaller step size and larger leaves.
MODEL_CONFIGS = {
    "v0.0": TreeConfig(Weighting.NONE, rounds=2, depth=1),
    "v0.1": TreeConfig(Weighting.NONE),
    "v0.2": TreeConfig(Weighting.CLASS, step_size=0.3, min_leaf_share=0.02),
    "v0.3": TreeConfig(Weighting.AMOUNT),
}
MAIN_CONFIG = "v0.3"

FitFunction = Callable[[TreeConfig, Sequence[str]], PipelineModel]


def model_config(
    name: str, rounds: int | None = None, depth: int | None = None
) -> TreeConfig:
    """Return the named config, optionally overriding the number of boosting rounds or the tree depth."""
    if name not in MODEL_CONFIGS:
        raise ValueError(
            f"unknown model config {name!r}; choose one of {', '.join(MODEL_CONFIGS)}"
        )
    overrides = {
        setting: value
        for setting, value in (("rounds", rounds), ("depth", depth))
        if value is not None
    }
    if min(overrides.values(), default=1) < 1:
        raise ValueError("a model needs at least one tree of at least one level")
    return replace(MODEL_CONFIGS[name], **overrides)


def _inputs(features: Sequence[str]) -> list[str]:
    return [f"_input_{feature}" for feature in features]


def _build_preprocessor(
    features: Sequence[str], expressions: Sequence[str]
) -> SQLTransformer:
    columns = ", ".join(
        f"{sql} AS `{name}`" for sql, name in zip(expressions, _inputs(features))
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def _get_binning_config(config: TreeConfig) -> TreeConfig:
    """Return a config that retains only the settings that affect binning."""
    return TreeConfig(config.weighting, bins=config.bins, seed=config.seed)


def _build_imputation_exprs(features: Sequence[str]) -> list[str]:
    return [f"coalesce(nanvl(`{name}`, NULL), {_MISSING})" for name in features]


def _build_tree_input_stages(features: Sequence[str]) -> list[Transformer]:
    assembler = VectorAssembler(inputCols=_inputs(features), outputCol="_features")
    return [_build_preprocessor(features, _build_imputation_exprs(features)), assembler]


@dataclass(frozen=True)
class TrainingSet:
    """A labelled dataset and its class balance, reusable across fits. Each fit reads it up to four times."""

    rows: DataFrame
    balance: ClassBalance

    @classmethod
    def of(cls, dataset: DataFrame) -> Self:
        """Build a training set and compute its class balance. Only amount weighting requires an amount column."""
        amount = (
            "transaction_amount"
            if "transaction_amount" in dataset.columns
            else lit(None)
        )
        return cls(dataset, ClassBalance.of(dataset, amount))

    def fit(
        self, config: TreeConfig, features: Sequence[str] = MODEL_FEATURES
    ) -> PipelineModel:
        """Fit boosted trees. The model resolves its features by column name."""
        with self.prepared([config], features) as fit:
            return fit(config, features)

    @contextmanager
    def prepared(
        self, configs: Sequence[TreeConfig], candidate_features: Sequence[str]
    ) -> Iterator[FitFunction]:
        """Yield a ``fit`` function for any of ``configs`` and any subset of ``candidate_features``, binning only once."""
        if self.balance.row_count <= _FEW_ROWS:
            yield self._fit_row_by_row
            return
        binned_by_config = self._binned(
            list(dict.fromkeys(map(_get_binning_config, configs))), candidate_features
        )

        def fit(config: TreeConfig, features: Sequence[str]) -> PipelineModel:
            binned = binned_by_config[_get_binning_config(config)]
            indices = [candidate_features.index(feature) for feature in features]
            trees = binned.boost(
                indices,
                config.rounds,
                config.depth,
                config.step_size,
                config.min_leaf_share,
            )
            model = _to_spark_model(
                self.rows.sparkSession, trees, indices, binned.points, config
            )
            return PipelineModel(
                [*_build_tree_input_stages(features), _configure_for_scoring(model)]
            )

        try:
            yield fit
        finally:
            for binned in binned_by_config.values():
                binned.blocks.unpersist()

    def _arranged(self, *columns: Column | str) -> DataFrame:
        # Split points come from a sample of each partition. Partitioning and sorting deterministically
        # makes the model reproducible across reruns, file layouts and cluster sizes.
        return (
            self.rows.select("event_id", *columns)
            .repartition(
                max(_MIN_TASKS, math.ceil(self.balance.row_count / _TASK_ROWS)),
                "event_id",
            )
            .sortWithinPartitions("event_id")
        )

    def _fit_row_by_row(
        self, config: TreeConfig, features: Sequence[str]
    ) -> PipelineModel:
        input_stages = _build_tree_input_stages(features)
        weight = self.balance.weight(config.weighting).alias("_weight")
        train_df = PipelineModel(input_stages).transform(
            self._arranged(*features, "is_fraud_flag", weight)
        )
        return PipelineModel(
            [
                *input_stages,
                _configure_for_scoring(_build_classifier(config).fit(train_df)),
            ]
        )

    def _sampled(
        self, columns: Sequence[Column], fraction: float, seed: int
    ) -> pa.Table:
        """Collect ``columns`` for a row sample. Sampling shuffles only ids and hashes, then joins back the few rows."""
        join_key = xxhash64("event_id", *columns).alias("_key")
        sampled_keys = checkpoint_rows(
            _sample_for_split_points(
                self._arranged(join_key).select("_key"), fraction, seed
            )
            .groupBy("_key")
            .count()
        )
        sampled_df = (
            self.rows.select(join_key, *columns)
            .join(broadcast(sampled_keys), "_key")
            .distinct()
        )
        return (
            sampled_df.select("*", explode(sequence(lit(1), "count")))
            .toArrow()
            .sort_by("_key")
        )

    def _binned(
        self, configs: Sequence[TreeConfig], features: Sequence[str]
    ) -> dict[TreeConfig, BinnedRows]:
        """Bin all rows for each config. Bin edges come from a sample of about ``bins ** 2`` rows."""
        row_count = self.balance.row_count
        input_names = _inputs(features)
        feature_columns = [
            expr(sql).cast("double").alias(name)
            for sql, name in zip(_build_imputation_exprs(features), input_names)
        ]
        weight_columns = [
            self.balance.weight(config.weighting).alias(f"_weight_{n}")
            for n, config in enumerate(configs)
        ]
        total_weights = self.rows.agg(
            *(
                F.sum(weight.cast("decimal(38, 15)")).cast("double")
                for weight in weight_columns
            )
        ).first()
        samples, binned_by_config = {}, {}
        for index, config in enumerate(configs):
            fraction = min(max(config.bins**2, _LEAST_SAMPLE_ROWS) / row_count, 1.0)
            if (sample_key := (fraction, config.seed)) not in samples:
                samples[sample_key] = self._sampled(
                    [*feature_columns, *weight_columns], *sample_key
                )
            *feature_samples, weight = (
                samples[sample_key][name].to_numpy()
                for name in [*input_names, f"_weight_{index}"]
            )
            bins = min(config.bins, row_count)
            split_points = [
                find_split_points(column, weight, fraction * total_weights[index], bins)
                for column in feature_samples
            ]
            train_df = self.rows.select(
                *feature_columns, "is_fraud_flag", weight_columns[index]
            )
            binned_by_config[config] = BinnedRows.of(
                train_df, split_points, row_count, total_weights[index]
            )
        return binned_by_config


def train_trees(
    dataset: DataFrame, config: TreeConfig, features: Sequence[str] = MODEL_FEATURES
) -> PipelineModel:
    """Train boosted trees on a labelled dataset, which is read up to five times."""
    return TrainingSet.of(dataset).fit(config, features)


def train_logistic(dataset: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Train an unweighted logistic regression on unscaled features, imputing nulls with 0.

    It minimises the summed logistic loss plus an L2 penalty of half the sum of the squared coefficients.
    """
    train_df = checkpoint_rows(dataset.select(*features, "is_fraud_flag"))
    balance = ClassBalance.of(train_df, amount=lit(None))
    if balance.fraud_count == balance.row_count:
        raise ValueError("there is nothing but fraud to learn from")
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="is_fraud_flag",
        probabilityCol="_probability",
        rawPredictionCol="_margin",
        predictionCol="_prediction",
        # Spark averages the loss over the rows, so divide the penalty by the row count too.
        regParam=1 / balance.row_count,
        standardization=False,
        maxIter=200,
        tol=1e-7,
    )
    imputer = _build_preprocessor(
        features, [f"coalesce(`{feature}`, 0)" for feature in features]
    )
    assembler = VectorAssembler(inputCols=_inputs(features), outputCol="_features")
    return Pipeline(stages=[imputer, assembler, regression]).fit(train_df)


def get_logistic_coefficients(
    model: PipelineModel, features: Sequence[str]
) -> dict[str, float]:
    """Return a logistic model's coefficients by feature, plus its ``intercept``."""
    regression = model.stages[-1]
    return {
        **dict(zip(features, regression.coefficients.tolist())),
        "intercept": regression.intercept,
    }


def with_score(
    dataset: DataFrame, model: PipelineModel, output_column: str = "score"
) -> DataFrame:
    """Add the model's fraud probability. Column order and any label column do not affect it."""
    if isinstance(model.stages[-1], GBTClassificationModel):
        rounds = model.stages[-1].getNumTrees
        scored_df = _with_margins(dataset, model, [rounds])
        probability = _probability(_log_odds(rounds))
    else:
        scored_df = model.transform(dataset)
        probability = vector_to_array("_probability")[1]
    return scored_df.select(*dataset.columns, probability.alias(output_column))


def with_staged_scores(
    dataset: DataFrame, model: PipelineModel, stages: Sequence[int]
) -> DataFrame:
    """Repeat each row per stage, adding ``rounds`` and the ``score`` and ``log_odds`` of the first ``rounds`` trees."""
    stage_scores = (
        struct(
            lit(n).alias("rounds"),
            _probability(_log_odds(n)).alias("score"),
            _log_odds(n).alias("log_odds"),
        )
        for n in stages
    )
    return _with_margins(dataset, model, stages).select(
        *dataset.columns, inline(array(*stage_scores))
    )


def log_loss() -> Column:
    """Compute each row's log loss from ``log_odds``. Numerically stable even for tiny true-class probabilities."""
    wrong_class_logit = when(is_fraud(), -col("log_odds")).otherwise(col("log_odds"))
    return greatest(wrong_class_logit, lit(0.0)) + log1p(exp(-F.abs(wrong_class_logit)))


def _build_classifier(config: TreeConfig) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="_features",
        labelCol="is_fraud_flag",
        weightCol="_weight",
        maxIter=config.rounds,
        maxDepth=config.depth,
        stepSize=config.step_size,
        minWeightFractionPerNode=config.min_leaf_share,
        maxBins=config.bins,
        seed=config.seed,
    )


def _sample_for_split_points(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows ``GBTClassifier`` would use for split points. ``DataFrame.sample`` selects different rows."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _to_spark_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    features: Sequence[int],
    points: Sequence,
    config: TreeConfig,
) -> GBTClassificationModel:
    """Convert fitted trees to a native Spark ML model, which can be saved, loaded and applied without this package."""
    spark_package = spark._jvm.org.apache.spark
    classifier = _build_classifier(config)
    leaf_cls = spark_package.ml.tree.LeafNode
    internal_cls = spark_package.ml.tree.InternalNode
    split_cls = spark_package.ml.tree.ContinuousSplit
    stats_cls = spark_package.mllib.tree.impurity.VarianceCalculator
    tree_cls = spark_package.ml.regression.DecisionTreeRegressionModel
    to_double_array = partial(classifier._new_java_array, java_class=spark._jvm.double)

    def build_java_node(tree: Tree, node_id: int):
        # Scores and feature importances need neither a node's own variance nor its row count.
        value = tree.values[node_id]
        weight = tree.weights[node_id]
        stats = stats_cls(to_double_array([weight, weight * value, math.nan]), 0)
        if node_id not in tree.splits:
            return leaf_cls(value, math.nan, stats)
        feature, split_bin, gain = tree.splits[node_id]
        java_split = split_cls(
            features.index(feature), float(points[feature][split_bin])
        )
        return internal_cls(
            value,
            math.nan,
            gain,
            build_java_node(tree, 2 * node_id),
            build_java_node(tree, 2 * node_id + 1),
            java_split,
            stats,
        )

    java_trees = [
        tree_cls(f"{classifier.uid}_{n}", build_java_node(tree, ROOT), len(features))
        for n, tree in enumerate(trees)
    ]
    trees_and_weights = classifier._new_java_array(
        java_trees, tree_cls
    ), to_double_array([float(tree.step) for tree in trees])
    java_model = spark_package.ml.classification.GBTClassificationModel(
        classifier.uid, *trees_and_weights, len(features), 2
    )
    return classifier._copyValues(GBTClassificationModel(java_model))


def _extract_trees(gbt_model: GBTClassificationModel) -> list[Tree]:
    """Parse the trees from a Spark ML model's debug string, which lists every node in preorder at full precision."""
    node_matches = re.finditer(
        r"If \(feature (\d+) \S+ (\S+)\)|Predict: (\S+)", gbt_model.toDebugString
    )

    def parse_subtree(tree: Tree, node_id: int) -> Tree:
        feature, threshold, value = next(node_matches).groups()
        if value:
            tree.values[node_id] = float(value)
            return tree
        tree.splits[node_id] = (int(feature), float(threshold), math.nan)
        return parse_subtree(parse_subtree(tree, 2 * node_id), 2 * node_id + 1)

    return [
        parse_subtree(Tree(step, {}, {}, {}), ROOT) for step in gbt_model.treeWeights
    ]


def _with_margins(
    dataset: DataFrame, model: PipelineModel, stages: Sequence[int]
) -> DataFrame:
    """Compute margins in batches, because the model's own ``transform`` allocates several vector objects per row."""
    imputer, assembler, gbt_model = model.stages
    margins = staged_margins(
        _extract_trees(gbt_model), stages, assembler.getInputCols()
    )
    return imputer.transform(dataset).withColumn("_margins", margins)


def _log_odds(rounds: int) -> Column:
    return 2 * col(f"_margins.after_{rounds}")


def _probability(log_odds: Column) -> Column:
    return 1 - 1 / (1 + exp(log_odds))


def _configure_for_scoring(trees: GBTClassificationModel) -> GBTClassificationModel:
    return (
        trees.setFeaturesCol("_features")
        .setProbabilityCol("_probability")
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
