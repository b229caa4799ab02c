"""Fast whole-text encoding with public byte-pair tokenizers.

Tokenizers whose split rule starts a new word at white space, and at ASCII
punctuation after a letter or digit, give a text the ids of its pieces one after
another. Pieces repeat often: ids of the ones seen are kept, and only new words
reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

PIECE = re.compile(r"\s*\S+|\s+")
# Python counts these as white space, tokenizers don't; texts that hold them are encoded in one go.
ODD_SPACE = re.compile("[\x1c-\x1f]")
PLAIN = re.compile(r" [^\W\d_]+")
MARKS = ".,;:!?|"
# Pieces kept before the memory is started anew, about 300 MB.
MAX_KEPT = 1_500_000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, small enough to travel with a job to every executor."""
    return Path(path).read_text(encoding="utf-8")


@cache
def encoder(definition: str, max_kept: int = MAX_KEPT, special_as_text: bool = False) -> Encoder:
    """One encoder per Python process and definition, so that its memory serves all tasks."""
    return Encoder(definition, max_kept, special_as_text)


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    A special token's string in a text, such as an end mark, gets that token's id; with ``special_as_text``
    it is read as ordinary text, so that no document can feign one.
    """

    def __init__(self, definition: str, max_kept: int = MAX_KEPT, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = special_as_text
        self.special = [] if special_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kept: dict[str, bytes] = {}
        self.max_kept = max_kept

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_words(self, words: list[str]) -> None:
        """Letters after one space are a single word to the split rule, so many go through it in one text."""
        plain, t = [w for w in words if PLAIN.fullmatch(w)], self.tokenizer
        text = "".join(plain)
        parts = t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(text) if t.normalizer else text)
        if len(parts) == len(plain):
            merge = t.model.tokenize
            self.kept.update({w: array("I", [token.id for token in merge(part)]).tobytes()
                              for w, (part, _) in zip(plain, parts)})
        words = [w for w in words if w not in self.kept]
        self.kept.update(zip(words, self._ids(words)))

    def _learn(self, pieces: set[str]) -> None:
        split = {}
        for piece in pieces:
            stem = piece.rstrip(MARKS)
            split[piece] = (stem, piece[len(stem):]) if stem and stem[-1].isalnum() else (piece, "")
        self._learn_words([w for w in {part for parts in split.values() for part in parts if part} if w not in self.kept])
        self.kept.update({p: self.kept[stem] + (self.kept[marks] if marks else b"") for p, (stem, marks) in split.items()})

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text, in order; a null text has none."""
        for text in texts:
            text = text or ""
            if ODD_SPACE.search(text) or any(mark in text for mark in self.special):
                yield self._ids([text])[0]
                continue
            pieces = PIECE.findall(text)
            if new := set(pieces).difference(self.kept):
                if len(self.kept) + len(new) > self.max_kept:
                    self.kept, new = {}, set(pieces)
                self._learn(new)
            yield b"".join(map(self.kept.__getitem__, pieces))
