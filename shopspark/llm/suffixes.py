"""Suffix arrays by doubling the sorted length, and the common prefixes of neighbouring suffixes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _words(text: np.ndarray, letters: int) -> tuple[np.ndarray, int]:
    """The letters from each place on as one number that sorts like them, zeros after the end, and how many it holds."""
    bits = max(letters - 1, 1).bit_length()
    words, width, most = text, 1, 63 // bits
    while width < most:
        step = min(width, most - width)
        later = np.zeros_like(words)
        later[:-step] = words[step:]
        words = words << bits * step | later & (1 << bits * step) - 1
        width += step
    return words, width


def suffix_array(text: Sequence[int], letters: int, depth: int | None = None) -> list[int]:
    """Starts of all suffixes in sorted order. ``text`` holds 0 to ``letters`` - 1 and ends with its only 0.

    Suffixes are first sorted by as many letters as one number holds. Each
    round then doubles that length for those that are still equal: what
    follows is the beginning of a later suffix, whose rank is known. With
    ``depth``, suffixes that share so many letters may stand in any order.
    """
    text = np.asarray(text, np.int64)
    n = len(text)
    keys, width = _words(text, letters)
    order, rank, slots = np.arange(n), np.zeros(n, np.int64), np.arange(n)
    while True:
        by_key = np.argsort(keys)
        starts, keys = order[slots][by_key], keys[by_key]
        new = np.append(True, keys[1:] != keys[:-1])
        order[slots] = starts
        rank[starts] = np.maximum.accumulate(np.where(new, slots, 0))
        slots = slots[~(new & np.append(new[1:], True))]  # places in the order that equal suffixes share
        if not len(slots) or (depth is not None and width >= depth):
            return order.tolist()
        keys = rank[order[slots]] * n + rank[order[slots] + width]
        width *= 2


def permuted_common_prefixes(text: Sequence[int], suffixes: list[int], most: int) -> np.ndarray:
    """For each suffix, in text order, how much of it the suffix sorted before it shares, up to ``most``."""
    text, order = np.asarray(text, np.int64), np.asarray(suffixes)
    words, width = _words(text, int(text.max()) + 1)
    shared = np.zeros(len(text), np.int32)
    # By its size, the difference of two words tells how many of their last letters it covers.
    sizes = 1 << int(text.max()).bit_length() * np.arange(width)
    going, before = order[1:], order[:-1]
    for length in range(0, most, width):
        apart = words[going + length] ^ words[before + length]
        shared[going] = np.minimum(length + width - np.searchsorted(sizes, apart, "right"), most)
        going, before = going[apart == 0], before[apart == 0]
    return shared
