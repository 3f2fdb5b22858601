"""Hashed n-grams of whole texts as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
# Symbols of a text that are hashed at once; bounds memory for very long texts.
PIECE = 1 << 20


def pieces(text: str | bytes) -> Iterator[str | bytes]:
    """The text in pieces of bounded length, cut after a blank where there is one."""
    at, blank = 0, " " if isinstance(text, str) else b" "
    while len(text) - at > PIECE:
        cut = text.rfind(blank, at, at + PIECE) + 1 or at + PIECE
        yield text[at:cut]
        at = cut
    yield text[at:]


def mixed(codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit codes."""
    codes = (codes ^ (codes >> np.uint64(29))) * _MIX
    return codes ^ (codes >> np.uint64(32))


def gram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` symbols, in order; none if there are fewer."""
    size = len(symbols) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    codes = symbols[:size].astype(np.uint64)
    for k in range(1, n):
        codes = codes * _STEP + symbols[k : k + size]
    return mixed(codes)
