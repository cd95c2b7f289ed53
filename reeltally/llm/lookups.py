"""The small side of a join with the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from reeltally.operators.skew import can_broadcast
from reeltally.sources.scratch import materialize

# A number takes eight bytes in a row, and at least two as JSON.
_ROW_BYTES_PER_JSON_BYTE = 4


def prepare_lookup_table(frame: DataFrame) -> DataFrame:
    """Store and measure a frame that is about to be joined to many long texts.

    If it is small, it is broadcast and the texts stay where they are. Otherwise it is hashed, so
    that the texts are shuffled once but never sorted. The measure is the size of its values, as
    files can compress without limit.
    """
    stored = materialize(frame)
    json_bytes = stored.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    small = can_broadcast(json_bytes * _ROW_BYTES_PER_JSON_BYTE)
    return stored.hint("broadcast" if small else "shuffle_hash")
