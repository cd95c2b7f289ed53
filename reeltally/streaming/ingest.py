"""Streaming ingestion of ratings into a table partitioned by month."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reeltally.functions.times import is_plausible_time, month_label, utc_month
from reeltally.sources import filesystem
from reeltally.sources.key_filter import build_key_filter
from reeltally.sources.schemas import RATINGS, TEXT, build_schema
from reeltally.sources.tables import append_rows, literal_frame, read_table
from reeltally.streaming.job import StreamJob

UNKNOWN_MONTH = "unknown"

_INGESTED_SCHEMA = StructType([*RATINGS, *build_schema(month=TEXT)])


def _rows_equal(left: str, right: str) -> Column:
    conditions = (
        col(f"{left}.{name}").eqNullSafe(col(f"{right}.{name}"))
        for name in RATINGS.names
    )
    return reduce(and_, conditions)


class IngestRatings(StreamJob):
    """Ingests and deduplicates ratings, regardless of how late duplicates arrive.

    Each batch is deduplicated against the target table, filtered to the batch's users and months.
    This avoids unbounded streaming state and makes retries idempotent: a replayed batch appends
    only the missing rows.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        month = when(is_plausible_time(), month_label(utc_month())).otherwise(
            UNKNOWN_MONTH
        )
        return stream.withColumn("month", month).writeStream.foreachBatch(self._land)

    def result(self) -> DataFrame:
        if not filesystem.exists(self.spark, self._table):
            return literal_frame(self.spark, [], _INGESTED_SCHEMA)
        return read_table(self.spark, self._table, _INGESTED_SCHEMA)

    @property
    def _table(self) -> str:
        return f"{self.folder}/ratings"

    def _land(self, batch: DataFrame, _batch_id: int) -> None:
        # Safe to collect: plausible timestamps span 130 years, or at most about 1,600 months.
        months = [row.month for row in batch.select("month").distinct().collect()]
        incoming = batch.distinct().alias("arrived")
        duplicates = (
            self.result()
            .filter(col("month").isin(months))
            .transform(build_key_filter(batch.select("user_id")))
            .alias("stored")
            .join(incoming, _rows_equal("stored", "arrived"), "left_semi")
            .alias("resent")
        )
        new_rows = incoming.join(
            duplicates, _rows_equal("arrived", "resent"), "left_anti"
        )
        append_rows(
            new_rows.hint("rebalance", "month"), self._table, ["user_id"], ["month"]
        )
