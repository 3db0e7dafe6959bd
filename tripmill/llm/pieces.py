"""Token ids of whole texts, found once for each distinct piece of text.

A split function cuts texts at places where the tokenizer can never join them.
A worker then encodes only the pieces it has not met lately, and joins the ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

KEPT_CHARACTERS = 15_000_000
TOGETHER = 2_000_000


class PieceCache:
    """Encodes texts piece by piece. Ids are little-endian unsigned 32-bit integers, as bytes.

    The cache starts anew when it holds over ``kept_characters``, which bounds its memory.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]], kept_characters: int = KEPT_CHARACTERS):
        self.split, self.encode, self.limit = split, encode, kept_characters
        self.known: dict[str, bytes] = {}
        self.held = 0

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text in order. New pieces of about ``TOGETHER`` bytes of texts are encoded at once."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self.split(text.decode("utf-8", "replace")))
            size += len(text)
            if size >= TOGETHER:
                yield from self._join(waiting)
                waiting, size = [], 0
        yield from self._join(waiting)

    def _join(self, texts: list[list[str]]) -> Iterator[bytes]:
        distinct = set().union(*texts)
        if self.held > self.limit:
            self.known, self.held = {}, 0
        new = list(distinct.difference(self.known))
        self.held += sum(map(len, new)) + 20 * len(new)
        self.known.update(zip(new, self.encode(new)))
        for pieces in texts:
            yield b"".join(map(self.known.__getitem__, pieces))
