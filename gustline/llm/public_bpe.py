"""Byte-level BPE ids of whole texts by the tiktoken library.

The library's pattern engine gives up on white space runs of some hundred
thousand characters.  Texts with such runs go through the encoder of
``byte_bpe`` instead, which takes any length and gives the same ids.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import tiktoken

from gustline.llm.byte_bpe import SPLIT_PATTERN, load

LONG = 10_000
_LONG_SPACE = re.compile(rf"\s{{{LONG}}}")


class TextEncoder:
    """Encoder for one rank file; ``special`` maps strings that are one id
    wherever they stand in a text (by default, all text is ordinary)."""

    def __init__(self, ranks: str, special: dict[str, int] | None = None):
        self.ranks = ranks
        self.special = special or {}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=load(ranks).ranks,
                                          special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as unsigned 32-bit integers."""
        if self.split and self.split.search(text):
            return np.concatenate([np.array([self.special[part]], np.uint32) if part in self.special
                                   else self._ordinary(part) for part in self.split.split(text)])
        return self._ordinary(text)

    def _ordinary(self, text: str) -> np.ndarray:
        if len(text) >= LONG and _LONG_SPACE.search(text):
            return load(self.ranks).encode([text])[0].astype(np.uint32)
        return self.encoding.encode_to_numpy(text, disallowed_special=())


@cache
def text_encoder(ranks: str, special: tuple[tuple[str, int], ...] = ()) -> TextEncoder:
    """One encoder per file, special strings and Python process."""
    return TextEncoder(ranks, dict(special))
