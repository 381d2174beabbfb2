"""Binary classification with logistic regression on numeric and categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import rate, sum_if
from tallyhouse.functions.numbers import clip, finite, signed_log
from tallyhouse.operators.groups import join_groups
from tallyhouse.scratch import materialize

_NUM_FOLDS = 10

# Pseudo-count for smoothing the target encoding, which shrinks rare levels towards the base rate.
_PRIOR_ROWS = 20


def split_name(label: Column, unit_id: Column, test_every: int = 5) -> Column:
    """Return ``unlabelled`` for a null label, ``test`` if the id is divisible by ``test_every``, else ``train``."""
    return (
        F.when(label.isNull(), "unlabelled")
        .when(unit_id % test_every == 0, "test")
        .otherwise("train")
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """Mean imputation for numeric columns and target encoding for categorical columns.

    ``levels`` is a DataFrame, so there is no limit on cardinality. For each ``column_name`` and ``level``, including
    null, it holds row counts (``rows``) and positive counts (``hits``) as arrays over random training folds.
    """

    means: dict[str, float]
    categories: Sequence[str]
    levels: DataFrame | None
    base_rate: float

    def apply(
        self, df: DataFrame, holdout_fold: Column | None = None
    ) -> tuple[DataFrame, list[Column]]:
        """Return ``df`` joined with the level statistics, and the feature expressions to evaluate on it.

        Counts from a training row's ``holdout_fold`` are excluded to prevent target leakage.
        """
        features = []
        for name, mean in self.means.items():
            value = finite(F.col(name).cast("double"))
            imputed = F.coalesce(value, F.lit(mean))
            features += [imputed, signed_log(imputed), value.isNull().cast("double")]
        for index, name in enumerate(self.categories):
            stats = F.struct("rows", "hits").alias(f"_seen_{index}")
            lookup = self.levels.where(F.col("column_name") == name).select(
                F.col("level").alias("_level"), stats
            )
            df = join_groups(
                df.withColumn("_level", F.col(name).cast("string")),
                lookup,
                ["_level"],
                "left",
            )
            features.append(self._log_odds(F.col(f"_seen_{index}"), holdout_fold))
        return df, features

    def _log_odds(self, stats: Column, holdout_fold: Column | None) -> Column:
        """Return the smoothed log-odds of the label for a level. Unseen levels fall back to the base rate."""

        def count_out_of_fold(fold_counts: Column) -> Column:
            holdout_count = 0 if holdout_fold is None else fold_counts[holdout_fold]
            return F.coalesce(fold_counts[_NUM_FOLDS] - holdout_count, F.lit(0))

        n_rows = count_out_of_fold(stats["rows"])
        n_pos = count_out_of_fold(stats["hits"])
        return F.log(
            (n_pos + _PRIOR_ROWS * self.base_rate)
            / (n_rows - n_pos + _PRIOR_ROWS * (1 - self.base_rate))
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted logistic regression model, with one weight per encoded feature."""

    encoding: FeatureEncoding
    intercept: float
    weights: list[float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` to ``df``. Rows with nulls or unseen categories are kept."""
        joined, features = self.encoding.apply(df)
        margin = sum(
            (weight * value for weight, value in zip(self.weights, features)),
            F.lit(self.intercept),
        )
        return joined.select(
            *df.drop("probability").columns,
            (1 / (1 + F.exp(-margin))).alias("probability"),
        )


def train(
    df: DataFrame,
    label: Column,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> Classifier:
    """Fit a classifier and its feature encoding using only ``df``. With no labelled rows, it always predicts 0.5."""
    fold = F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_FOLDS)).cast("int")
    examples = df.where(label.isNotNull()).withColumns(
        {"_label": label.cast("int"), "_fold": fold}
    )
    aggregates = (
        F.count("*"),
        F.sum("_label"),
        *(F.avg(finite(F.col(name))) for name in numeric_columns),
    )
    n_rows, n_pos, *means = examples.agg(*aggregates).first()
    if not n_rows:
        return Classifier(FeatureEncoding({}, [], None, 0.5), 0.0, [])
    means = {name: float(mean or 0) for name, mean in zip(numeric_columns, means)}
    encoding = FeatureEncoding(
        means,
        categorical_columns,
        _count_levels(examples, categorical_columns),
        (n_pos + 1) / (n_rows + 2),
    )

    joined, features = encoding.apply(examples, F.col("_fold"))
    feature_names = [f"input_{index}" for index in range(len(features))]
    train_df = materialize(
        joined.select("_label", *features).toDF("label", *feature_names)
    )
    assembled = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(assembled)
    return Classifier(encoding, model.intercept, model.coefficients.toArray().tolist())


def _count_levels(
    examples: DataFrame, categorical_columns: Sequence[str]
) -> DataFrame | None:
    """Count rows and positives per categorical level. Each array holds one count per fold, followed by the total."""
    if not categorical_columns:
        return None

    def sum_by_fold(value: Column) -> Column:
        return F.array(
            *(sum_if(F.col("_fold") == fold, value) for fold in range(_NUM_FOLDS)),
            F.sum(value),
        )

    categorical_df = examples.select(
        "_label", "_fold", *(F.col(name).cast("string") for name in categorical_columns)
    )
    levels = categorical_df.unpivot(
        ["_label", "_fold"], list(categorical_columns), "column_name", "level"
    )
    counts = sum_by_fold(F.lit(1)).alias("rows"), sum_by_fold(F.col("_label")).alias(
        "hits"
    )
    return materialize(levels.groupBy("column_name", "level").agg(*counts))


@dataclass(frozen=True)
class ClassificationMetrics:
    """Evaluation metrics for a binary classifier. A metric is ``None`` if it is undefined for the data."""

    rows: int
    accuracy: float | None
    log_loss: float | None
    roc_area: float | None


def evaluate(predictions: DataFrame, label: Column) -> ClassificationMetrics:
    """Evaluate the ``probability`` column against the non-null labels."""
    labelled = predictions.where(label.isNotNull()).select(
        "probability", label.cast("double").alias("label")
    )
    probability = F.col("probability")
    is_positive = F.col("label") == 1
    true_class_probability = F.when(is_positive, probability).otherwise(1 - probability)
    n_rows, n_pos, accuracy, log_loss = labelled.agg(
        F.count("*"),
        F.count_if(is_positive),
        rate((probability >= 0.5) == is_positive),
        F.avg(-F.log(clip(true_class_probability, low=1e-15))),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return ClassificationMetrics(
        n_rows,
        accuracy,
        log_loss,
        evaluator.evaluate(labelled) if 0 < n_pos < n_rows else None,
    )
