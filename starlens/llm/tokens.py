"""Token ids of whole texts from a tokenizer file, with each distinct piece encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain, filterfalse

import numpy as np
from tokenizers import Tokenizer

# Unicode's White_Space characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
BARE_PIECE = re.compile(f"[^{SPACE}]+")
# A comma or full stop between a plain letter or digit and a space.
STOP = re.compile("([.,])(?<=[a-z0-9].)(?= )")


class PieceIds(dict):
    """The ids of text pieces as little-endian 32-bit integers, kept for the next text.

    A piece is a word with the white space before it.  The tokenizers served
    here split at the start of white space before anything else, so the ids of a
    text are those of its pieces in order.  At ``limit`` pieces it starts afresh,
    and pieces of over 100 characters are not kept, so memory stays bounded.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= self.limit:
            self.clear()
        if len(piece) <= 100:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PIECE.findall(text)))

    @cached_property
    def plain_words(self) -> bool:
        """Whether the tokenizer drops white space and case, and parts words from their punctuation.

        White space, case and a final comma or full stop then needn't make a piece of its own.
        """
        plain, other = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("a . 1 , b", " \tA. 1,\n b "))
        return plain == other

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, with as few different ones as the tokenizer allows."""
        if not self.plain_words:
            return PIECE.findall(text)
        lowered = text.lower() if text.isascii() else text.encode().lower().decode()  # A-Z only
        return BARE_PIECE.findall(STOP.sub(r" \1", lowered))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of every text; all new pieces of up to 256 texts are encoded in one call."""
        for at in range(0, len(texts), 256):
            cut = [self.pieces(t) for t in texts[at : at + 256]]
            if len(self) >= self.limit:
                self.clear()
            new = list(set(filterfalse(self.__contains__, chain.from_iterable(cut))))
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            end = 0
            for piece, found in zip(new, ids, strict=True):
                start, end = end, end + 4 * len(found)
                self[piece] = flat[start:end]
            yield from (b"".join(map(self.__getitem__, pieces)) for pieces in cut)
            for piece in new:
                if len(piece) > 100:
                    del self[piece]


@lru_cache(maxsize=1)
def piece_ids(path: str, limit: int = 1_000_000) -> PieceIds:
    """One :class:`PieceIds` for each Python worker, so that later tasks find its pieces."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return PieceIds(path, limit)
