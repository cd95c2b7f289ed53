"""Interval merging for text spans within a document."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, inline, struct


def merge_spans(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans of a ``document`` into single rows.

    ``extra_aggs`` are additional aggregates over each group of merged spans. Spans are deduplicated
    per document before the shuffle, so the number a task receives is bounded by the text length.
    """
    span = struct(*spans.drop("document").columns)
    distinct_spans = spans.groupBy("document").agg(collect_set(span).alias("spans"))
    window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        distinct_spans.select("document", inline("spans"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy("document", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs)
        .drop("run")
    )
