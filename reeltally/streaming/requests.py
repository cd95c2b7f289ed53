"""Streaming job that serves recommendations for ``rec`` commands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.commands import extract_command_terms, is_valid_command
from reeltally.operators.skew import skew_join
from reeltally.sources.key_filter import build_key_filter
from reeltally.sources.schemas import DOUBLE, INT, LONG, build_schema
from reeltally.sources.versions import VersionedFolder
from reeltally.streaming.job import StreamJob, batch_name

_RESPONSE_SCHEMA = build_schema(
    command_id=LONG, user_id=LONG, position=INT, movie_id=LONG, score=DOUBLE
)


class AnswerRecRequests(StreamJob):
    """Appends the requested user's recommendations for each ``rec`` command, ignoring other commands.

    ``lists`` is the materialized output of ``recommend_all``, ideally sorted by user. Each batch
    looks up its users there without reading the ratings. Responses are committed as a single
    version labeled with the batch name, so restarts do not produce duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, lists: DataFrame) -> None:
        super().__init__(spark, folder)
        self._lists = lists
        self._answers = VersionedFolder(spark, f"{folder}/answers")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        text = col("command_text")
        user_id = get(extract_command_terms(text), 0).try_cast("long")
        requests = stream.filter(is_valid_command(text, "rec")).withColumn(
            "user_id", user_id
        )
        return requests.writeStream.foreachBatch(self._answer)

    def result(self) -> DataFrame:
        batch_paths = (version.path for version in self._answers.newest_first())
        return self.spark.read.schema(_RESPONSE_SCHEMA).parquet(*batch_paths)

    def _answer(self, requests: DataFrame, batch_id: int) -> None:
        if self._answers.find(batch_name(batch_id)):
            return
        recommendations = self._lists.transform(
            build_key_filter(requests.select("user_id"))
        )
        with self._answers.commit(batch_name(batch_id)) as path:
            skew_join(requests, recommendations, "user_id").select(
                *_RESPONSE_SCHEMA.names
            ).write.parquet(path)
