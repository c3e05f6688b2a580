"""Synthetic text for testing the text operators."""

from __future__ import annotations

import random
from itertools import accumulate, product

from tests.helpers import read_frame, frame_to_rows

CLASHING_COLUMNS = (
    "score",
    "spans",
    "matches",
    "row",
    "kept",
    "host",
    "line",
    "length",
    "position",
    "fingerprint",
    "n_tokens",
    "toxic",
    "edits",
    "others",
    "_rank",
)

_SYLLABLES = (
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "hé",
    "ji",
    "ko",
    "lu",
    "ma",
    "nö",
    "pi",
    "re",
    "su",
)
_WORDS = [
    "".join(parts)
    for size in (1, 2, 3, 4)
    for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_WORDS) + 1)))


def generate_text(seed: int, num_words: int = 80) -> str:
    return " ".join(
        random.Random(seed).choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, long and non-ASCII texts, null IDs, and duplicate IDs and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, generate_text(4)),
        (4, generate_text(4)),
        (4, generate_text(40)),
        (None, generate_text(5)),
        (None, generate_text(6)),
        (7, generate_text(7, 30_000)),
        (8, "a" * 20_000),
        (9, "Één ΟΔΟΣ İstanbul 東京タワー、😀 é x y <|endoftext|> it's 3.5,b.c\0"),
        (10, generate_text(4)),
        (-11, "one two"),
    ]


def sample_documents(data_dir: str) -> list[tuple[int, str | None]]:
    return frame_to_rows(read_frame(data_dir, "documents")[["doc_id", "text"]])
