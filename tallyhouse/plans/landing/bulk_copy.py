"""Bulk copy of delivered play files into a typed table, with invalid lines routed to a rejects table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_time
from tallyhouse.functions.delimited import split_fields
from tallyhouse.functions.numbers import to_integer
from tallyhouse.plans.landing.delivery import Delivery
from tallyhouse.scratch import materialize
from tallyhouse.sources.catalog import create_table, insert_rows
from tallyhouse.sources.commits import CommitLog

log = logging.getLogger(__name__)

PLAYS_SCHEMA = "user_id bigint, track_id string, listen_time timestamp_ntz"
REJECTS_SCHEMA = "object_key string, line_no bigint, line string, reason string"
MAX_TRACK_ID_LENGTH = 255


@dataclass(frozen=True)
class CopyResult:
    loaded: int
    rejected: int


def get_rejects_table_name(table: str) -> str:
    """Return the name of the table that stores the rejected lines for ``table``."""
    return f"{table}_rejects"


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into typed fields, setting a rejection ``reason`` on invalid lines.

    Lines are parsed independently, so an unclosed quote does not affect the lines after it.
    """
    raw_user_id, track_id, raw_listen_time = (
        F.get("fields", position) for position in range(3)
    )
    typed_columns = {
        "user_id": to_integer(raw_user_id, signed=False),
        "track_id": track_id,
        "listen_time": to_time(raw_listen_time),
    }
    reason = (
        F.when(F.col("line").isNull(), "cannot be read")
        .when(~F.is_valid_utf8("line"), "not UTF-8 text")
        .when(F.col("fields").isNull(), "broken quoting")
        .when(F.array_size("fields") != len(typed_columns), "wrong number of fields")
        .when(F.col("user_id").isNull(), "bad user_id")
        .when(
            track_id.isNull() | (F.length(track_id) > MAX_TRACK_ID_LENGTH),
            "bad track_id",
        )
        .when(
            raw_listen_time.isNotNull() & F.col("listen_time").isNull(),
            "bad listen_time",
        )
    )
    return (
        lines.where((F.col("line_no") > 0) | F.col("line").isNull())
        .withColumn("fields", split_fields(F.col("line")))
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .withColumn(
            "line", F.when(F.col("reason").isNotNull(), F.make_valid_utf8("line"))
        )
        .drop("fields")
    )


def copy_plays(
    delivery: Delivery, table: str, folder: str | None = None, recreate: bool = False
) -> CopyResult:
    """Append valid lines to ``table`` and invalid lines to its rejects table, then verify the row counts.

    Missing tables are created, with their files in ``folder`` if one is given; ``recreate`` drops the tables first.
    The table has no key, so copying a file twice duplicates its rows. Retrying a failed copy of the same files
    resumes it instead: a commit log records the initial row counts, which show which appends have completed.
    """
    validated_df = materialize(parse_and_validate_lines(delivery.lines()))
    spark = validated_df.sparkSession
    is_valid = F.col("reason").isNull()
    result = CopyResult(
        *validated_df.agg(F.count_if(is_valid), F.count_if(~is_valid)).first()
    )

    create_table(spark, table, PLAYS_SCHEMA, folder, recreate)
    create_table(spark, get_rejects_table_name(table), REJECTS_SCHEMA, folder, recreate)
    appends = {
        get_rejects_table_name(table): (~is_valid, result.rejected),
        table: (is_valid, result.loaded),
    }
    row_counts = [spark.table(name).count() for name in appends]
    commit_log = CommitLog(
        spark, f"{folder or spark.conf.get('spark.sql.warehouse.dir')}/{table}-copies"
    )
    initial_counts = _begin_or_resume(
        commit_log, delivery.fingerprint(), row_counts, may_resume=not recreate
    )

    for (name, (condition, expected)), row_count, initial_count in zip(
        appends.items(), row_counts, initial_counts
    ):
        if row_count == initial_count:
            insert_rows(validated_df.where(condition), name)
        if (added := spark.table(name).count() - initial_count) != expected:
            commit_log.note("abandoned")
            raise RuntimeError(
                f"{name} grew by {added} rows, but {expected} were copied"
            )
    commit_log.note("done")
    log.info(
        "Copied %d plays into %s and set %d lines aside",
        result.loaded,
        table,
        result.rejected,
    )
    return result


def _begin_or_resume(
    commit_log: CommitLog, fingerprint: str, row_counts: list[int], may_resume: bool
) -> list[int]:
    """Begin or resume the copy of these files and return the tables' row counts from when it began."""
    history = commit_log.history()
    if may_resume and history and history[-1].label.startswith(f"begun-{fingerprint}-"):
        return [int(row_count) for row_count in history[-1].label.split("-")[2:]]
    commit_log.note("-".join(["begun", fingerprint, *map(str, row_counts)]))
    return row_counts
