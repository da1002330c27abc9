"""Word-wise memo for byte-level BPE, whose tokens never cross a space that follows a letter."""

from __future__ import annotations

import re
from collections.abc import Callable

#: White space, then a space, then no word: only here can tokens cross the start of a space.
JOINED_SPACE = re.compile(r" (?!\S)(?<=\s )")
#: Characters of memoised words, at most, before the memo starts afresh.
MEMO_CHARS = 6_000_000


class Memo(dict):
    """Results of a function by text; it starts afresh once the texts have more than ``limit`` characters."""

    def __init__(self, function: Callable[[str], bytes], limit: int):
        super().__init__()
        self.function, self.limit, self.chars = function, limit, 0

    def __missing__(self, text: str) -> bytes:
        result = self.function(text)
        if self.chars > self.limit:
            self.clear()
            self.chars = 0
        self[text] = result
        self.chars += len(text)
        return result


class ChunkEncoder:
    """Encodes texts as little-endian id bytes, calling ``encode`` once for each word not seen before.

    A text is cut before each space. With the byte-level split pattern such
    a cut always lies between two tokens, except inside runs of white space;
    texts with such runs are encoded whole.
    """

    def __init__(self, encode: Callable[[str], bytes], memo_chars: int | None = None):
        self.encode = encode
        self.words = Memo(lambda word: encode(f" {word}"), memo_chars or MEMO_CHARS)

    def __call__(self, text: str) -> bytes:
        if JOINED_SPACE.search(text):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.words.__getitem__, words))
