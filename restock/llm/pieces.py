"""A SentencePiece vocabulary as plain tables that tasks can hold.

A vocabulary of the unigram kind carries log probabilities.  One of the BPE
kind carries ranks only; a piece of rank r then counts as seen in proportion
to 1 / (r + 1), as word frequencies fall in running text.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

SPACE = "▁"
LATIN = "0-9A-Za-zÀ-ɏ"
# Runs of Latin letters and digits, or of other characters, led by the spaces before them; a line break stands alone.
# No piece reaches over these cuts.
PRE_TOKENS = re.compile(f"{SPACE}*(?:[{LATIN}]+|[^{SPACE}\n{LATIN}]+)|{SPACE}+|\n")


@dataclass
class PieceVocabulary:
    """Pieces with id and natural-log probability, and the ids that stand for single bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    byte_log: float
    end_log: float
    longest: int = field(init=False)

    def __post_init__(self):
        self.longest = max(map(len, self.pieces))

    @classmethod
    def load(cls, model: bytes) -> PieceVocabulary:
        """Read a serialised SentencePiece model that has byte pieces."""
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto.FromString(model)
        normal = [(i, p) for i, p in enumerate(proto.pieces) if p.type in (p.NORMAL, p.USER_DEFINED)]
        byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == p.BYTE]
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary has no pieces for single bytes")
        if any(m != p.piece for _, p in normal for m in [PRE_TOKENS.match(p.piece)[0]]):
            raise ValueError("the vocabulary has pieces that reach over the end of a pre-token")
        ranked = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        logs = {i: -math.log(1 - p.score) if ranked else p.score for i, p in normal}
        rare = -math.log(len(normal) + 1) if ranked else min(logs.values()) - 10
        # One more share of the mass goes to the end of a text, as to the most frequent piece.
        end = max(logs.values())
        total = math.log(math.fsum(map(math.exp, [*logs.values(), *[rare] * 256, end])))
        return cls({p.piece: (i, logs[i] - total) for i, p in normal}, byte_ids, rare - total, end - total)


def pre_tokens(text: str) -> list[str]:
    """The parts of a text, led by a space, that segmentation never joins; spaces as the visible mark."""
    return PRE_TOKENS.findall(SPACE + text.replace(" ", SPACE))
