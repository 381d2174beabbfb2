"""Corpus sampling to match target token shares across multiple dimensions, using only DataFrame operations."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.llm.documents import deterministic_uniform
from tallyhouse.operators.groups import join_groups, with_group_aggregates
from tallyhouse.scratch import checkpoint, materialize

log = logging.getLogger(__name__)

# Either an explicit weight per dimension value, or an exponent applied to each value's token count to get its weight:
# 1 preserves the existing distribution, and 0 makes it uniform.
Target = Mapping[str | None, float] | float

BALANCED_TARGETS: Mapping[str, Target] = {"topic": 0.9, "lang": 0.7, "source": 0.5}

# Order matters: a text is assigned the first topic with a matching keyword.
TOPIC_KEYWORDS = {
    "legal": ["License", "Copyright", "rights reserved"],
    "technical": ["://", "=", "{"],
    "contact": ["@"],
}
DEFAULT_TOPIC = "general"

# Up to this many cells (a few megabytes) are raked in a single task to avoid a shuffle at each step.
MAX_CELLS_IN_ONE_TASK = 100_000

_SWEEPS_PER_JOB = 4


def topic_of(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in ``text``, or ``DEFAULT_TOPIC`` if none matches."""
    matches = [
        F.when(reduce(or_, map(text.contains, words)), topic)
        for topic, words in keywords.items()
    ]
    return F.coalesce(*matches, F.lit(DEFAULT_TOPIC))


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Target] = BALANCED_TARGETS,
    token_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Apply :func:`mix_to_targets` by ``source``, ``lang`` and the ``topic`` of ``text``, counting words as tokens."""
    return mix_to_targets(_extract_mixing_features(docs), targets, token_share, seed)


def sample_documents(
    docs: DataFrame,
    targets: Mapping[str, Target] = BALANCED_TARGETS,
    token_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return the full rows that :func:`mix_documents` keeps. Text is shuffled only if there are very many cells."""
    features = _extract_mixing_features(docs)
    cells = features.groupBy(*targets).agg(total("n_tokens").alias("tokens"))
    calibrated = join_groups(features, rake(cells, targets, token_share), list(targets))
    return calibrated.where(_is_sampled(seed)).select("row.*")


def _extract_mixing_features(docs: DataFrame) -> DataFrame:
    n_tokens = F.regexp_count("text", F.lit(r"\S+")).alias("n_tokens")
    topic = topic_of(F.col("text")).alias("topic")
    return docs.select(
        "doc_id", "source", "lang", topic, n_tokens, F.struct("*").alias("row")
    )


def _is_sampled(seed: int) -> Column:
    return deterministic_uniform(F.col("doc_id").cast("long"), "mixing", seed) < F.col(
        "probability"
    )


def mix_to_targets(
    df: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    seed: int = 0,
    id_column: str = "doc_id",
    tokens_column: str = "n_tokens",
) -> DataFrame:
    """Return ``doc_id``, the columns named in ``targets``, ``n_tokens``, the calibrated ``probability`` and ``kept``.

    In expectation, the kept rows contain ``token_share`` of all tokens, distributed according to each dimension's
    target. Sampling is without replacement, so a value with fewer tokens than its target is kept in full and the
    sample is smaller. If targets conflict, the last one takes precedence.

    Null is treated as a regular dimension value, and values missing from a mapping have weight 0. Null or negative
    token counts are treated as 0, and those rows still get their cell's probability. Returns one row per input row.
    The random draw depends only on ``seed`` and the id, so duplicate rows are all kept or all dropped.
    """
    dimensions = {f"dimension_{i}": name for i, name in enumerate(targets)}
    features = materialize(
        df.select(
            df[id_column].cast("long").alias("doc_id"),
            *(df[name].alias(alias) for alias, name in dimensions.items()),
            F.greatest(df[tokens_column].cast("long"), F.lit(0)).alias("n_tokens"),
        )
    )
    cells = features.groupBy(*dimensions).agg(F.sum("n_tokens").alias("tokens"))
    probabilities = rake(
        cells, {alias: targets[name] for alias, name in dimensions.items()}, token_share
    )
    return join_groups(features, probabilities, list(dimensions)).select(
        "doc_id",
        *(F.col(alias).alias(name) for alias, name in dimensions.items()),
        "n_tokens",
        "probability",
        _is_sampled(seed).alias("kept"),
    )


def rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 40,
    max_cells_in_one_task: int = MAX_CELLS_IN_ONE_TASK,
) -> DataFrame:
    """Compute the sampling ``probability`` of each cell (a combination of dimension values with a ``tokens`` total).

    Iterative proportional fitting scales the cell weights to each dimension's target in turn, until no probability
    changes by more than ``tolerance``. A cell's probability is its weight, capped at 1.
    """
    cells = materialize(cells)
    fits_one_task = cells.count() <= max_cells_in_one_task
    fitted = cells.withColumn("weight", F.lit(float(token_share)))
    for dimension, target in targets.items():
        fitted = join_groups(
            fitted,
            _compute_token_quotas(cells, dimension, target, token_share),
            [dimension],
        )
    probability = F.least("weight", F.lit(1.0))
    expected_tokens = F.sum(probability * F.col("tokens"))

    def scale_to_quota(df: DataFrame, dimension: str) -> DataFrame:
        if fits_one_task:
            df = df.withColumn(
                "expected", expected_tokens.over(Window.partitionBy(dimension))
            )
        else:
            df = with_group_aggregates(
                checkpoint(df), [dimension], expected=expected_tokens
            )
        factor = F.coalesce(F.try_divide(f"{dimension}_quota", "expected"), F.lit(1.0))
        return df.withColumn(
            "weight", F.col("weight") * factor * F.col(f"{dimension}_wanted")
        ).drop("expected")

    for _ in range(0, max_sweeps, _SWEEPS_PER_JOB):
        fitted = (fitted.repartition(1) if fits_one_task else fitted).withColumn(
            "before", probability
        )
        fitted = checkpoint(
            reduce(scale_to_quota, list(targets) * _SWEEPS_PER_JOB, fitted)
        )
        if fitted.where(F.abs(probability - F.col("before")) > tolerance).isEmpty():
            break
    else:
        log.warning(
            "Raking has not settled after %d sweeps; the targets may be out of reach",
            max_sweeps,
        )
    return fitted.select(*targets, probability.alias("probability"))


def _compute_token_quotas(
    cells: DataFrame, dimension: str, target: Target, token_share: float
) -> DataFrame:
    """Return the target token count and a 0/1 inclusion flag for each value of ``dimension``."""
    value, tokens = F.col(dimension), F.col("tokens")
    if isinstance(target, Mapping):
        weight = F.coalesce(
            *(F.when(value.eqNullSafe(name), float(target[name])) for name in target),
            F.lit(0.0),
        )
        include_flag = F.signum(weight)
    else:
        weight = F.when(tokens > 0, tokens**target).otherwise(0.0)
        include_flag = F.lit(1.0)
    marginals = cells.groupBy(dimension).agg(F.sum(tokens).alias("tokens"))
    marginals = with_group_aggregates(
        marginals,
        [],
        per_weight=F.try_divide(token_share * F.sum(tokens), F.sum(weight)),
    )
    quota = F.coalesce(weight * F.col("per_weight"), F.lit(0.0))
    return marginals.select(
        dimension,
        quota.alias(f"{dimension}_quota"),
        include_flag.alias(f"{dimension}_wanted"),
    )
