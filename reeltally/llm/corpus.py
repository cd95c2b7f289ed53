"""Read corpus tables and locate the tokenizer files used by the predefined queries."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

_NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out test split, which covers a fifth of all ids."""
    return crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels in the training split."""
    return read_corpus_table(spark, folder, "labels").filter(~is_held_out())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
