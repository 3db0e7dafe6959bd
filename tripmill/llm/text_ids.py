"""Token ids of many texts at once, as one flat array, for vectorised work inside tasks.

Texts are cut where a tokenizer can never join what lies on both sides. Arrow
finds the distinct pieces, those not met lately are encoded, and NumPy gathers the
ids of all occurrences.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tripmill.llm.byte_bpe import CHUNKS, SPLIT_PATTERN

#: Ids of some pieces one after another, where each piece's ids start, and how many they are.
PieceIds = tuple[np.ndarray, np.ndarray, np.ndarray]
#: Never part of valid UTF-8, so it can mark the cuts.
CUT = b"\xff"
#: White space before a space: the split pattern then looks beyond the space, so not every space is a place to cut.
UNEVEN = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] "
#: First bytes of non-ASCII white space, and of many letters.
MAYBE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def valid_texts(column: pa.Array) -> pa.Array:
    """A text column as strings: null becomes empty, and bytes that are no UTF-8 become replacement characters."""
    texts = pc.fill_null(column.cast(pa.binary()), b"")
    try:
        checked = texts.cast(pa.string())
        checked.validate(full=True)
        return checked
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


class KnownPieces:
    """Ids of the pieces that a worker has met. It starts anew above ``most`` pieces, which bounds its memory."""

    def __init__(self, encode: Callable[[pa.Array], PieceIds], most: int = 1 << 20):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.pieces: pa.Array | None = None
        self.found: PieceIds = np.zeros(0, np.uint32), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def look_up(self, pieces: pa.Array) -> np.ndarray:
        """The place of each of some distinct pieces in ``found``."""
        if self.pieces is None or len(self.pieces) > self.most:
            self._forget()
            self.pieces = pieces[:0]
        places = pc.index_in(pieces, self.pieces)
        new = pc.is_null(places)
        ids, starts, lengths = self.encode(pieces.filter(new))
        new_places = len(self.pieces) + np.arange(len(pieces)) - np.cumsum(~new.to_numpy(zero_copy_only=False))
        self.found = tuple(map(np.concatenate, zip(self.found, (ids, starts + len(self.found[0]), lengths))))
        self.pieces = pa.concat_arrays([self.pieces, pieces.filter(new)])
        return np.where(new.to_numpy(zero_copy_only=False), new_places, pc.fill_null(places, 0).to_numpy())

    def ids(self, pieces: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids end. ``pieces`` lists each text's pieces."""
        every = pieces.flatten().dictionary_encode()
        which = self.look_up(every.dictionary)[every.indices.to_numpy()]
        ids, starts, lengths = self.found
        n = lengths[which]
        ends = np.concatenate(([0], np.cumsum(n)))
        # A slice of texts has fewer than 2**31 ids.
        at = np.repeat((starts[which] - ends[:-1]).astype(np.int32), n)
        at += np.arange(len(at), dtype=np.int32)
        bounds = pieces.offsets.to_numpy()
        return ids[at], ends[bounds[1:] - bounds[0]]


def cut_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Cuts each text before spaces, where no match of the byte-level split pattern goes across or looks beyond."""
    marked = pc.replace_substring(texts.cast(pa.binary()), b" ", CUT + b" ")
    uneven = pc.match_substring_regex(texts, UNEVEN)
    if pc.any(uneven).as_py():
        cut = [CUT.join(piece.encode() for piece in CHUNKS.findall(text)) for text in texts.filter(uneven).to_pylist()]
        marked = pc.replace_with_mask(marked, uneven, pa.array(cut, pa.binary()))
    return pc.split_pattern(marked, CUT)


def _joined(pieces: pa.Array) -> str:
    """All of some binary values as one text, straight from Arrow's buffer."""
    offsets = np.frombuffer(pieces.buffers()[1], dtype=np.int32)[pieces.offset : pieces.offset + len(pieces) + 1]
    return pieces.buffers()[2][int(offsets[0]) : int(offsets[-1])].to_pybytes().decode() if len(pieces) else ""


class ByteLevelIds:
    """Encodes with a byte-level vocabulary, given as its tokens in order of rank."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = tokens, pattern
        self.encoding: tiktoken.Encoding | None = None
        self.known: KnownPieces | None = None

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens, "pattern": self.pattern, "encoding": None, "known": None}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids end."""
        if self.encoding is None:
            ranks = {token: rank for rank, token in enumerate(self.tokens)}
            self.encoding = tiktoken.Encoding("corpus", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={})
            self.sizes = np.array([len(token) for token in self.tokens])
            self.known = KnownPieces(self._piece_ids)
        return self.known.ids(cut_before_spaces(texts))

    def _piece_ids(self, pieces: pa.Array) -> PieceIds:
        """Pieces that begin with a space and a letter are encoded together, as one text; their sizes tell the ids apart."""
        offsets = np.frombuffer(pieces.buffers()[1], dtype=np.int32)[pieces.offset : pieces.offset + len(pieces) + 1]
        content = np.frombuffer(pieces.buffers()[2] or b"", dtype=np.uint8)
        size = np.diff(offsets)
        together = size > 1
        first = offsets[:-1][together]
        together[together] = (content[first] == 0x20) & ~MAYBE_SPACE[content[first + 1]]
        joined = _joined(pieces.filter(pa.array(together)))
        ids = self.encoding.encode_to_numpy(joined, disallowed_special=())
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(size[together])) + 1
        lengths = np.zeros(len(pieces), dtype=np.int32)
        lengths[together] = np.diff(ends, prepend=0)
        alone = [self.encoding.encode_ordinary(p.decode()) for p in pieces.filter(pa.array(~together)).to_pylist()]
        lengths[~together] = [len(a) for a in alone]
        starts = np.zeros(len(pieces), dtype=np.int32)
        starts[together] = ends - lengths[together]
        starts[~together] = len(ids) + np.cumsum(lengths[~together]) - lengths[~together]
        return np.concatenate([ids, np.array([i for a in alone for i in a], dtype=np.uint32)]), starts, lengths
