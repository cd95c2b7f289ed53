"""SentencePiece word segmentation using joins and higher-order functions.

A word's lattice has one edge per substring in the vocabulary. A Viterbi pass records the last edge
of the best path for every prefix, then backtracks from the end of the word. For a unigram model,
the best path has the highest total score. For a BPE model, it is the unique path produced by the
merges, which the same pass recovers exactly using the piece table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    flatten,
    from_json,
    get,
    isnotnull,
    least,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from reeltally.llm.piece_model import SentencePieceModel

# Maps (best edges so far, candidate edge) to (whether to update its end position, entry to store).
Relaxation = Callable[[Column, Column], tuple[Column, Column]]


def segment_words(words: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add token ``ids`` to distinct rows with a normalized ``word`` column.

    An out-of-vocabulary character becomes an edge with a null id. Input already partitioned by word
    requires no shuffle, so the edges stay local to their task.
    """
    group_cols = words.columns
    pieces = model.table(words.sparkSession)
    max_length = least("end", lit(max(map(len, model.ids))))
    substrings = (
        words.withColumn("end", explode(sequence(lit(1), length("word"))))
        .withColumn("length", explode(sequence(lit(1), max_length)))
        .withColumn(
            "piece", substring("word", col("end") - col("length") + 1, "length")
        )
    )
    edge = struct("end", "length", *pieces.drop("piece").columns)
    lattices = (
        substrings.join(broadcast(pieces), "piece", "left")
        .filter(isnotnull("id") | (col("length") == 1))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(edge)).alias("edges"))
    )
    path = _viterbi(
        col("edges"), _relax_by_score if model.is_unigram else _relax_by_merges
    )

    def encode_edge(path_edge: Column) -> Column:
        fallback_ids = _encode_unknown_character(
            substring("word", path_edge["end"], 1), model
        )
        return when(path_edge["id"].isNull(), fallback_ids).otherwise(
            array(path_edge["id"])
        )

    return lattices.select(
        *group_cols, flatten(transform(path, encode_edge)).alias("ids")
    )


def _viterbi(edges: Column, relax: Relaxation) -> Column:
    """Return the best path through ``edges``, which must be sorted by end position, then length."""

    def forward_step(best: Column, edge: Column) -> Column:
        should_update, entry = relax(best, edge)
        updated = concat(F.slice(best, 1, edge["end"] - 1), array(entry))
        return when((edge["length"] == 1) | should_update, updated).otherwise(best)

    def backward_step(path: Column, edge: Column) -> Column:
        is_adjacent = edge["end"] == path[0]["end"] - path[0]["length"]
        return when(is_adjacent, concat(array(edge), path)).otherwise(path)

    def backtrack(best: Column) -> Column:
        return aggregate(reverse(best), F.slice(best, -1, 1), backward_step)

    return aggregate(edges, F.slice(edges, 1, 0), forward_step, backtrack)


def _relax_by_score(best: Column, edge: Column) -> tuple[Column, Column]:
    prefix_score = get(best, edge["end"] - edge["length"] - 1)["score"]
    path_score = coalesce(prefix_score, lit(0.0)) + edge["score"]
    return path_score >= get(best, edge["end"] - 1)["score"], edge.withField(
        "score", path_score
    )


def _relax_by_merges(best: Column, edge: Column) -> tuple[Column, Column]:
    right_matches = get(best, edge["end"] - 1)["length"] == edge["right"]
    left_node = get(best, edge["end"] - edge["right"] - 1)["node"]
    return (
        right_matches & (left_node >= edge["low"]) & (left_node <= edge["high"]),
        edge,
    )


def _encode_unknown_character(character: Column, model: SentencePieceModel) -> Column:
    if model.byte_ids is None:
        return array(lit(model.unknown_id))
    byte_ids = from_json(lit(str(model.byte_ids)), "array<int>")
    hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
    return transform(
        hex_bytes, lambda hex_byte: byte_ids[conv(hex_byte, 16, 10).cast("int")]
    )
