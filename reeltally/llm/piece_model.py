"""Vocabulary, merge rule and decoding tables for a SentencePiece model."""

import re
from bisect import bisect_left
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from reeltally.sources.tables import literal_frame

SPACE_MARK = "▁"
MAX_PIECES = 1_000_000

# In a serialized model, a user-defined symbol's text is followed by its score and piece type 4.
_USER_DEFINED_SUFFIX_PATTERN = re.compile(rb"\x15.{4}\x18\x04", re.DOTALL)


class SentencePieceModel:
    """A unigram or byte-pair model. One with user-defined symbols is refused.

    Pieces are written with plain spaces instead of the model's space mark.
    """

    def __init__(self, model_file: str) -> None:
        self.serialized = Path(model_file).read_bytes()
        self._library = processor = SentencePieceProcessor(model_proto=self.serialized)
        if len(processor) > MAX_PIECES:
            raise ValueError(
                f"A model of more than {MAX_PIECES} pieces is too large to broadcast"
            )
        if _has_user_defined_symbols(processor, self.serialized):
            raise ValueError(
                "The lattice cannot give user-defined symbols their precedence"
            )
        pieces = get_normal_pieces(processor).items()
        self.ids = {piece.replace(SPACE_MARK, " "): id_ for id_, piece in pieces}
        self._scores = {
            piece: processor.get_score(id_) for piece, id_ in self.ids.items()
        }
        if not set("".join(self.ids)) <= self.ids.keys():
            raise ValueError("Every character of a piece must be a piece too")
        self.unknown_id = processor.unk_id()
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.byte_ids = byte_ids if processor.is_byte(byte_ids[0]) else None
        self.marks_start = processor.normalize("a").startswith(SPACE_MARK)
        self.is_unigram = is_unigram(processor)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per piece, with the score or merge rule used to select lattice edges."""
        if self.is_unigram:
            rows = (
                (piece, id_, self._scores[piece]) for piece, id_ in self.ids.items()
            )
            return literal_frame(spark, rows, "piece string, id int, score double")
        schema = "piece string, id int, node int, right int, low int, high int"
        return literal_frame(spark, self._merge_rows(), schema)

    def spellings(self) -> list[bytes]:
        """Return the decoded bytes of each piece, indexed by id."""
        bytes_by_id = {id_: piece.encode() for piece, id_ in self.ids.items()}
        bytes_by_id |= {
            id_: bytes([value]) for value, id_ in enumerate(self.byte_ids or ())
        }
        bytes_by_id[self.unknown_id] = self._library.decode([self.unknown_id]).encode()
        return [bytes_by_id.get(id_, b"") for id_ in range(len(self._library))]

    def _merge_rows(self) -> list[tuple]:
        """Encode each BPE merge rule as a range of node indices.

        A piece is formed by merging a left and a right piece. The merge applies only if the text
        before the right piece still ends in the left piece at that merge step, meaning that it ends
        in either the left piece or one built from it by a later merge. Pieces are indexed
        (``node``) by their leftward merge history, which places those pieces in the contiguous
        range ``low`` to ``high``.
        """
        histories, merge_pairs = {}, {}
        for piece in sorted(self.ids, key=len):
            step = (self._scores[piece], self.ids[piece])
            if len(piece) == 1:
                histories[piece] = (step,)
            elif pair := self._last_merge(piece):
                merge_pairs[piece] = pair
                histories[piece] = (*histories[pair[1]], step)
        sorted_histories = sorted(histories.values())

        def encode_rule(piece: str) -> tuple[int, int, int]:
            if piece not in merge_pairs:
                return 0, 0, 0
            left, right = merge_pairs[piece]
            range_end = bisect_left(
                sorted_histories, (*histories[left], (self._scores[piece], -1))
            )
            return (
                len(right),
                bisect_left(sorted_histories, histories[left]),
                range_end - 1,
            )

        return [
            (
                piece,
                self.ids[piece],
                bisect_left(sorted_histories, history),
                *encode_rule(piece),
            )
            for piece, history in histories.items()
        ]

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """Return the pair merged to form ``piece``, or None if no merge sequence produces it."""
        symbols = list(piece)
        min_score = self._scores[piece]
        while len(symbols) > 2:
            bigrams = enumerate(left + right for left, right in pairwise(symbols))
            merges = [
                (-self._scores[bigram], i)
                for i, bigram in bigrams
                if bigram in self._scores
            ]
            if not merges:
                return None
            cost, i = min(merges)
            min_score = min(min_score, -cost)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        if min_score < self._scores[piece]:
            raise ValueError(
                f"The piece {piece!r} outranks a piece that it is made from"
            )
        return symbols[0], symbols[1]


def get_normal_pieces(processor: SentencePieceProcessor) -> dict[int, str]:
    """Return pieces by id, excluding control, unknown, unused and byte pieces."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    return {
        id_: processor.id_to_piece(id_)
        for id_ in range(len(processor))
        if not any(is_special(id_) for is_special in special_checks)
    }


def is_unigram(processor: SentencePieceProcessor) -> bool:
    """Check for n-best support, which is unigram-only, as the model type is not exposed."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _has_user_defined_symbols(
    processor: SentencePieceProcessor, model_proto: bytes
) -> bool:
    """Scan the serialized model for user-defined symbols, as the library has no check for them."""
    pieces = tuple(processor.id_to_piece(id_).encode() for id_ in range(len(processor)))
    matches = _USER_DEFINED_SUFFIX_PATTERN.finditer(model_proto)
    return any(model_proto.endswith(pieces, 0, match.start()) for match in matches)
