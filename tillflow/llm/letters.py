"""Texts as numpy arrays of folded characters."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


@lru_cache(maxsize=2)
def fold_table(digits: bool) -> np.ndarray:
    """For each code point its lower-case letter (or digit); 0 for everything else."""
    kept = str.isalnum if digits else str.isalpha
    return np.array(
        [ord(char.lower()[0]) if kept(char := chr(code)) else 0 for code in range(0x110000)],
        np.uint32,
    )


def folded(texts: list[str | None], digits: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All texts after one another, folded, and where each starts; a 0 follows each text."""
    lengths = np.array([len(text or "") + 1 for text in texts], np.int64)
    joined = "\n".join(text or "" for text in texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return fold_table(digits)[codes], np.cumsum(lengths) - lengths
