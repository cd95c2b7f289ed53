"""Document keys and helpers for joining per-document results back to corpus rows.

A corpus is a DataFrame with at least the columns ``doc_id`` and ``text``. Rows that match on both
are the same document and get the same result. Rows with different text are different documents,
even if their ids are equal or null. Documents are ordered by id, nulls first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from reeltally.llm.lookups import prepare_lookup_table


def document_key() -> Column:
    """Return the ``document`` column: a compact, non-null key that identifies and orders documents."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``document`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(document_key(), "text")


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct and left join ``results`` on the document key."""
    return _pack_rows(docs).join(prepare_lookup_table(results), "document", "left")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows whose key is in ``excluded.document``, leaving other rows unchanged."""
    keys = prepare_lookup_table(excluded.select("document").distinct())
    return unpack_rows(_pack_rows(docs).join(keys, "document", "left_anti"))


def unpack_rows(rows: DataFrame, **overrides: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, replacing or appending those given in ``overrides``."""
    row = col("row")
    for name, value in overrides.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def _pack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), struct("*").alias("row"))
