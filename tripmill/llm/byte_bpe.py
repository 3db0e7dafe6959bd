"""Byte-level BPE encoding and decoding with a vocabulary of ranked tokens.

Distinct pieces of text are encoded together: pieces of similar length form a
padded matrix of token ids, one piece to a row. In every round each row merges
its leftmost pair of the lowest rank, found in a hashed table of pairs, and the
matrix gets one column narrower; rows without a pair left are done.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re

import numpy as np
import regex
from pyspark.sql import DataFrame

from tripmill.llm.pieces import PieceCache
from tripmill.llm.wordbatch import with_text_columns

#: The published split pattern of the vocabulary; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs up to the next space or line feed that follows other text.
CHUNKS = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
UNEVEN = re.compile(r"\s |\0")
NO_PAIR = np.int32(2**31 - 1)
CELLS = 1 << 18
#: Texts that a worker encodes, decodes and hands on at once.
TEXT_BYTES = 2 << 20
LONGEST_ROW = 2048


def chunks(text: str) -> list[str]:
    """Cuts a text before spaces (or line feeds) that follow other characters than white space.

    No match of the split pattern goes across such a place, nor looks beyond it.
    """
    if UNEVEN.search(text):
        return CHUNKS.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def read_ranks(path: str) -> list[bytes]:
    """Tokens in order of rank, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


class PairTable:
    """Hash table from a pair of token ids to the id of their concatenation."""

    def __init__(self, tokens: list[bytes], ids: dict[bytes, int]):
        found = {}
        for merged, token in enumerate(tokens):
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = merged
        self.bits = max(10, len(found).bit_length() + 2)
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.merged = np.full(1 << self.bits, NO_PAIR, dtype=np.int32)
        keys, merged = np.fromiter(found, dtype=np.int64), np.fromiter(found.values(), dtype=np.int32)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.merged[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the merged pairs, ``NO_PAIR`` where a pair doesn't merge or a side is padding (-1)."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        result = np.full(keys.shape, NO_PAIR, dtype=np.int32)
        there = self.keys[slots]
        hit = there == keys
        result[hit] = self.merged[slots[hit]]
        open_ = np.nonzero(~hit & (there != -1) & (left >= 0) & (right >= 0))
        keys, slots = keys[open_], slots[open_]
        while len(keys):
            slots = (slots + 1) & ((1 << self.bits) - 1)
            there = self.keys[slots]
            hit = there == keys
            result[tuple(axis[hit] for axis in open_)] = self.merged[slots[hit]]
            more = ~hit & (there != -1)
            keys, slots, open_ = keys[more], slots[more], tuple(axis[more] for axis in open_)
        return result


class ByteBpe:
    """Encoder and decoder for one vocabulary. Travels to the tasks as its tokens; each worker keeps its own tables."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = tokens, pattern
        self.cache: PieceCache | None = None

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens, "pattern": self.pattern, "cache": None}

    def _prepare(self) -> PieceCache:
        ids = {token: i for i, token in enumerate(self.tokens)}
        self.single = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int32)
        self.pairs = PairTable(self.tokens, ids)
        self.whole = ids
        self.split = regex.compile(self.pattern)
        self.cache = PieceCache(chunks, self._encode_chunks)
        return self.cache

    def encode(self, texts: list[bytes]) -> list[bytes]:
        return list((self.cache or self._prepare()).ids(texts))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def _encode_chunks(self, new: list[str]) -> list[bytes]:
        matches = [self.split.findall(chunk) for chunk in new]
        pieces = list(set().union(*matches))
        known = dict(zip(pieces, self._encode_pieces([p.encode() for p in pieces])))
        return [b"".join(map(known.__getitem__, found)) for found in matches]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece. A piece that is a token itself is done at once."""
        result: list[bytes] = [b""] * len(pieces)
        rest = []
        for i, piece in enumerate(pieces):
            token = self.whole.get(piece)
            if token is not None:
                result[i] = token.to_bytes(4, "little")
            elif len(piece) > LONGEST_ROW:
                result[i] = self._merge_long(piece)
            else:
                rest.append(i)
        rest.sort(key=lambda i: len(pieces[i]))
        start = 0
        while start < len(rest):
            width = len(pieces[rest[start]])
            width += width // 8
            stop = start
            while stop < len(rest) and len(pieces[rest[stop]]) <= width and (stop - start + 1) * width <= CELLS:
                stop += 1
            stop = max(stop, start + 1)
            self._merge_rows(pieces, rest[start:stop], result)
            start = stop
        return result

    def _merge_rows(self, pieces: list[bytes], which: list[int], result: list[bytes]) -> None:
        width = len(pieces[which[-1]])
        lengths = np.array([len(pieces[i]) for i in which])
        filled = np.arange(width) < lengths[:, None]
        ids = np.full(filled.shape, -1, dtype=np.int32)
        ids[filled] = self.single[np.frombuffer(b"".join(pieces[i] for i in which), dtype=np.uint8)]
        ranks = self.pairs.lookup(ids[:, :-1], ids[:, 1:])
        rows = np.array(which)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), dtype=np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            done = best == NO_PAIR
            if done.any():
                ends = (ids[done] >= 0).sum(axis=1)
                for i, row, n in zip(rows[done].tolist(), ids[done].astype("<u4"), ends.tolist()):
                    result[i] = row[:n].tobytes()
                rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
                if not len(rows):
                    return
            n = np.arange(len(rows))
            ids[n, at] = best
            stay = np.ones(ids.shape, dtype=bool)
            stay[n, at + 1] = False
            ids = ids[stay].reshape(len(rows), -1)
            stay = np.ones(ranks.shape, dtype=bool)
            stay[n, at] = False
            ranks = ranks[stay].reshape(len(rows), -1)
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.pairs.lookup(ids[left, at[left] - 1], ids[left, at[left]])
            right = np.flatnonzero(at < ranks.shape[1])
            ranks[right, at[right]] = self.pairs.lookup(ids[right, at[right]], ids[right, at[right] + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece, with a heap of pairs: a row of its own would take quadratic time."""
        ids = self.single[np.frombuffer(piece, dtype=np.uint8)]
        first = self.pairs.lookup(ids[:-1], ids[1:])
        pairs = [(int(first[i]), i) for i in np.flatnonzero(first != NO_PAIR).tolist()]
        heapq.heapify(pairs)
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        while pairs:
            rank, i = heapq.heappop(pairs)
            j = after[i]
            if parts[i] is None or j == len(parts) or parts[i] + parts[j] != self.tokens[rank]:
                continue
            parts[i], parts[j] = self.tokens[rank], None
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(parts):
                    rank = self.whole.get(parts[left] + parts[after[left]])
                    if rank is not None:
                        heapq.heappush(pairs, (rank, left))
        return np.array([self.whole[p] for p in parts if p is not None], dtype="<u4").tobytes()


def with_byte_bpe(docs: DataFrame, ranks_path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Adds ``token_ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` (binary, read back from the ids).

    A null text is an empty one and has no ids. ``ranks_path`` is read where the job starts. Existing columns
    of these names are replaced, and ``keep`` names the others to carry along, all by default. Long texts are
    encoded whole and repeated rows alike; an empty table stays empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(ranks_path or default_ranks())))

    def both(texts: list[bytes]) -> dict[str, list[bytes]]:
        ids = sent.value.encode(texts)
        return {"token_ids": ids, "decoded": [sent.value.decode(i) for i in ids]}

    return with_text_columns(docs, both, "token_ids binary, decoded binary", keep=keep, max_bytes=TEXT_BYTES)


def with_token_digests(docs: DataFrame, ranks_path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Adds ``n_tokens`` and the SHA-256 digests of the ids and of the bytes decoded from them.

    The same coding as :func:`with_byte_bpe`, for checks of a corpus that need not carry the ids themselves.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(ranks_path or default_ranks())))

    def digests(texts: list[bytes]) -> dict[str, list]:
        found = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for ids in sent.value.encode(texts):
            found["n_tokens"].append(len(ids) // 4)
            found["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
            found["decoded_sha256"].append(hashlib.sha256(sent.value.decode(ids)).hexdigest())
        return found

    return with_text_columns(docs, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep=keep, max_bytes=TEXT_BYTES)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
