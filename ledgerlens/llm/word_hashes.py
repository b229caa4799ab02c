"""Words of many texts as 64-bit hashes, computed with whole-array operations.

Texts are laid end to end as UTF-8 bytes; words are found by byte class and hashed
by differences of a running polynomial sum, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

# Texts are handled in blocks of about this many bytes; a longer text spans several.
BLOCK_BYTES = 1 << 18
_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)
_SPACE = b" \t\n\r\x0b\x0c"


@dataclass
class Block:
    """Words of consecutive texts. ``text`` numbers the text of each word; bytes are in ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hashes: np.ndarray


@cache
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _classes(split_marks: bool) -> np.ndarray:
    """Class of each byte: 0 white space, 1 letters, digits and non-ASCII, 2 other marks."""
    table = np.ones(256, np.uint8)
    table[[b for b in range(128) if not chr(b).isalnum()]] = 2 if split_marks else 0
    table[list(_SPACE)] = 0
    return table


def _pieces(texts: Iterable[str | None], lower: bool, overlap: int) -> Iterator[tuple[int, bytes]]:
    for n, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        data = data.lower() if lower else data
        at = 0
        while len(data) - at > BLOCK_BYTES:
            # Cut between words where there are any, but always go on by about half a block at least.
            last_space = lambda low, high: max(data.rfind(c, low, high) for c in (b" ", b"\n"))
            cut = last_space(at + BLOCK_BYTES // 2, at + BLOCK_BYTES)
            cut = cut if cut > 0 else at + BLOCK_BYTES
            yield n, data[at:cut]
            back = last_space(cut - 2 * overlap, cut - overlap) if overlap else cut
            at = back if back > 0 else cut - overlap
        yield n, data[at:]


def word_blocks(texts: Iterable[str | None], lower: bool = False, split_marks: bool = True,
                overlap: int = 0) -> Iterator[Block]:
    """Blocks of words in text order; a text without words has none.

    With ``split_marks`` each run of punctuation is a word too. Where a long text is cut into blocks,
    about ``overlap`` bytes before the cut come again in the next one.
    """
    classes = _classes(split_marks)
    powers, inverses = _powers(_PRIME, 2 * BLOCK_BYTES + 2), _powers(_INVERSE, 2 * BLOCK_BYTES + 2)

    def block(held: list[tuple[int, bytes]]) -> Block:
        data = np.frombuffer(b"\n".join(d for _, d in held) + b"\n", np.uint8)
        kind = classes[data]
        bounds = np.flatnonzero(np.diff(kind, prepend=np.uint8(0)))
        is_word = kind[bounds] > 0
        start, end = bounds[is_word], np.append(bounds[1:], len(data))[is_word]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(np.multiply(data, powers[:len(data)], dtype=np.uint64), out=sums[1:])
        hashes = (sums[end] - sums[start]) * inverses[start]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        ends = np.cumsum([len(d) + 1 for _, d in held])
        text = np.array([n for n, _ in held], np.int64)[np.searchsorted(ends, start, side="right")]
        return Block(data, start, end, text, hashes)

    held, size = [], 0
    for n, data in _pieces(texts, lower, overlap):
        if held and size + len(data) > BLOCK_BYTES:
            yield block(held)
            held, size = [], 0
        held.append((n, data))
        size += len(data) + 1
    if held:
        yield block(held)
