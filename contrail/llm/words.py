"""Hashes of words and word runs of whole texts, as numpy arrays."""

from __future__ import annotations

import re

import numpy as np

from contrail.llm.text import WORD

_words = re.compile(WORD)
_random = np.random.default_rng(20)
BYTE = _random.integers(0, 1 << 64, 256, np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
PIECE = 1 << 20  # bytes hashed at a time


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_steps, _backs = _powers(STEP, PIECE), _powers(BACK, PIECE)


def words_of(text: str | None) -> list[str]:
    """The words of a text; none for NULL."""
    return _words.findall(text) if text else []


def mixed(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every bit depends on all others."""
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(29))


def word_hashes(text: str | None, fold_case: bool = False) -> np.ndarray:
    """One 64-bit hash per word of TEXT, in order; FOLD_CASE treats A-Z like a-z."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    out, at = [], 0
    while at < len(data):
        piece = data[at:at + PIECE]
        if at + PIECE < len(data):  # end the piece behind its last white space
            gaps = np.flatnonzero((piece == 32) | ((piece >= 9) & (piece <= 13)))
            if len(gaps):
                piece = piece[:gaps[-1] + 1]
            else:
                rest = data[at:]
                gaps = np.flatnonzero((rest == 32) | ((rest >= 9) & (rest <= 13)))
                piece = rest[:gaps[0] + 1] if len(gaps) else rest
        at += len(piece)
        if fold_case:
            piece = np.where((piece >= 65) & (piece <= 90), piece + 32, piece).astype(np.uint8)
        inside = np.concatenate([[False], (piece != 32) & ((piece < 9) | (piece > 13)), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        steps, backs = (_steps, _backs) if len(piece) <= PIECE else (_powers(STEP, len(piece)), _powers(BACK, len(piece)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE[piece] * steps[:len(piece)], dtype=np.uint64)])
        out.append(mixed((sums[ends] - sums[starts]) * backs[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of LENGTH consecutive words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    out, have = words, 1
    factors = _powers(STEP, length + 1)
    for bit in bin(length)[3:]:  # join two runs of equal length, and one more word where the length is odd
        out, have = out[:-have] * factors[have] + out[have:], 2 * have
        if bit == "1":
            out, have = out[:-1] * STEP + words[have:], have + 1
    return mixed(out)
