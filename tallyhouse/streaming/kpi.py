"""Daily genre KPI, updated incrementally from a stream of plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.groups import union_by_name
from tallyhouse.plans.music.kpi import (
    KPI_KEY,
    KPI_SCHEMA,
    compute_daily_genre_totals,
    select_kpi_columns,
    with_averages,
)
from tallyhouse.sources.durable import KeyedTable
from tallyhouse.streaming.runner import for_each_batch


class GenreKpi:
    """Maintains the KPI table in ``folder``, storing totals with each average so late plays merge into their own day.

    Each micro-batch reuses the batch job's logic, which pre-aggregates plays by track and day before joining songs.
    A streaming join would be skewed, shuffling every play of a popular track to one task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = f"{KPI_SCHEMA}, timed_count bigint, total_duration_ms double"
        self._table = KeyedTable(spark, f"{folder}/kpi", schema, key=KPI_KEY)

    def start(
        self, plays: DataFrame, songs: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame, label: str) -> None:
            self._add(compute_daily_genre_totals(batch, songs), label)

        return for_each_batch(
            plays.select("track_id", "listen_time"),
            process_batch,
            f"{self.folder}/checkpoint",
            trigger_interval,
        )

    def _add(self, batch_totals: DataFrame, label: str) -> None:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in batch_totals.columns
            if name not in KPI_KEY
        ]
        updates = (
            union_by_name(
                [batch_totals.withColumn("arrived", F.lit(True)), self._table.read()]
            )
            .groupBy(*KPI_KEY)
            .agg(*sum_exprs, F.bool_or("arrived").alias("arrived"))
            .where("arrived")
        )
        self._table.upsert(with_averages(updates), label, unique_keys=True)

    def read(self) -> DataFrame:
        return select_kpi_columns(self._table.read())
