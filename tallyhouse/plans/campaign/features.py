"""Build a numeric feature table for the campaign by imputing missing values and encoding categorical columns."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import compute_medians
from tallyhouse.operators.ranking import value_ranks
from tallyhouse.operators.skew import join_lookup
from tallyhouse.plans.campaign.deposits import CATEGORICAL_COLUMNS, deposited
from tallyhouse.scratch import materialize
from tallyhouse.sources.durable import TableSet

log = logging.getLogger(__name__)

UNKNOWN = "unknown"

_NUMERIC_COLUMNS = ("age", "balance", "duration", "campaign")
_FEATURE_FIELDS = [
    *(f"{name} double" for name in _NUMERIC_COLUMNS),
    *(f"{name}_code bigint" for name in CATEGORICAL_COLUMNS),
]
SCHEMAS = {
    "features": f"contact_id bigint, {', '.join(_FEATURE_FIELDS)}, label int",
    "codebook": "column_name string, value string, code bigint",
    "fills": "column_name string, fill_value string, filled_count bigint",
}


def open_feature_tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder, SCHEMAS)


def prepare_features(contacts: DataFrame, tables: TableSet) -> None:
    """Atomically replace the ``features``, ``codebook`` and ``fills`` (imputation report) tables.

    Numeric nulls are imputed with the column's exact median, and categorical nulls with ``unknown``. Each categorical
    column is ordinal-encoded from 0 in code point order, regardless of cardinality. The label is never imputed.
    """
    fill_values = (
        dict.fromkeys(_NUMERIC_COLUMNS)
        | compute_medians(contacts, _NUMERIC_COLUMNS)
        | dict.fromkeys(CATEGORICAL_COLUMNS, UNKNOWN)
    )
    null_counts = contacts.agg(
        *(F.count_if(F.col(name).isNull()) for name in fill_values)
    ).first()
    report = [
        (
            (name, None, 0)
            if fill_values[name] is None
            else (name, str(fill_values[name]), n)
        )
        for name, n in zip(fill_values, null_counts)
    ]
    log.info(
        "Columns with their fill value and the number of values filled: %s", report
    )

    imputed = contacts.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )
    category_values = imputed.unpivot(
        [], list(CATEGORICAL_COLUMNS), "column_name", "value"
    )
    ranks = value_ranks(
        category_values, "value", "code", ["column_name"], descending=False
    )
    codebook = materialize(ranks.withColumn("code", F.col("code") - 1))

    features = imputed.withColumn("label", deposited())
    for name in CATEGORICAL_COLUMNS:
        codes = (
            codebook.where(F.col("column_name") == name)
            .select("value", "code")
            .toDF(name, f"{name}_code")
        )
        features = join_lookup(features, codes, name, keys_from=imputed)
    report_df = contacts.sparkSession.createDataFrame(
        report, SCHEMAS["fills"]
    ).coalesce(1)
    tables.replace({"features": features, "codebook": codebook, "fills": report_df})
