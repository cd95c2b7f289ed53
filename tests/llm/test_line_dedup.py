"""Tests for line deduplication against an in-memory reference implementation."""

import random
import re
from collections import defaultdict

from reeltally.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps
from tests.event_log import record_execution
from tests.llm.texts import make_edge_case_docs, generate_text
from tests.support import count_row_occurrences, rows

BANNER = "Welcome to our little site"


def brute_force(docs: list[tuple[int, str]]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    expected = []
    for doc_id, text in docs:
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        expected.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return expected


def test_common_and_rare_lines(corpus, no_broadcasts):
    rng = random.Random(0)
    common = [
        BANNER,
        f"\t{BANNER.upper()}\x0b\r",
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "🙂" * 10,
    ]
    lines = common * 100 + [generate_text(10, seed) for seed in range(1500)]
    docs = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for n in range(1500)
    ]
    docs.append((1500, "\n".join(rng.choices(lines, k=3000))))
    docs.append((1501, "\n".join([BANNER] * 2000)))
    actual = drop_duplicate_lines(corpus(docs))
    assert rows(actual, "doc_id", "text", "n_lines", "n_dropped") == brute_force(docs)


def test_skewed_line_is_spread_across_tasks_without_python_udfs(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", f"concat('{BANNER}\\n', id) AS text"
    )
    with record_execution(spark) as execution:
        assert rows(drop_duplicate_lines(docs).where("n_dropped = 0"), "doc_id") == [
            (39_999,)
        ]
    assert execution.most_rows_dealt_to_a_task < 10_000
    assert not re.findall("Python|Pandas|Arrow", "".join(execution.plans))


def test_bitmaps_encode_keep_drop_transitions(corpus):
    docs = [
        (1, f"{BANNER}\n{BANNER}\nown\n{BANNER}"),
        (2, f"own\n{BANNER}\nown"),
        (3, BANNER),
    ]
    assert rows(build_keep_bitmaps(corpus(docs)), "document.doc_id", "flips") == [
        (1, [0, 2, 3, 4]),
        (2, [1, 2]),
    ]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(corpus):
    docs = [
        *make_edge_case_docs(),
        (None, BANNER),
        (1, BANNER),
        (2, BANNER),
        (2, BANNER),
    ]
    expected = [*make_edge_case_docs(), (None, ""), (1, ""), (2, BANNER), (2, BANNER)]
    assert count_row_occurrences(
        drop_duplicate_lines(corpus(docs), with_counts=False)
    ) == count_row_occurrences(corpus(expected))


def test_empty_corpus_returns_no_rows(corpus):
    assert drop_duplicate_lines(corpus([])).isEmpty()
