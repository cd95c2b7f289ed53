"""Synthetic test documents: random prose and common corpus edge cases."""

import random

DOCS_SCHEMA = "doc_id long, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "row",
    "hash",
    "position",
    "start",
    "end",
    "count",
    "key",
    "part",
    "word",
    "node",
    "size",
    "score",
    "kept",
    "lines",
    "flips",
    "rank",
    "first",
    "order",
    "range",
    "a.b",
)

_SYLLABLES = (
    "th",
    "er",
    "an",
    "ou",
    "é",
    "ñ",
    "tion",
    "ble",
    "st",
    "in",
    "re",
    "ly",
    "ß",
)
_COMMON_WORDS = ("the", "of", "and", "a", "in", "to", "is")


def words(count: int, seed: int) -> list[str]:
    """Generate random words: about 30% stop words, the rest built from syllables."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(count: int, seed: int) -> str:
    """Generate a single line of ``count`` random words, grouped into ten-word sentences."""
    tokens = words(count, seed)
    return " ".join(
        f"{' '.join(tokens[i : i + 10]).capitalize()}." for i in range(0, count, 10)
    )


def make_edge_case_docs() -> list[tuple[int | None, str | None]]:
    """Return documents with null, blank, very long or unusual text, null IDs and duplicates."""
    duplicate_text = generate_text(80, 900)
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\r\x0b\x0c "),
        (904, "one"),
        (905, generate_text(30_000, 905)),
        (906, "x" * 40_000),
        (907, "Émoji 🙂🙂 漢字かな İstanbul K  nbsp   é nul\x00 <|endoftext|> <s>"),
        (908, duplicate_text),
        (908, duplicate_text),
        (909, duplicate_text),
        (910, generate_text(30, 910)),
        (910, generate_text(30, 911)),
        (None, generate_text(30, 912)),
        (None, None),
        (-(2**63), generate_text(30, 913)),
    ]
