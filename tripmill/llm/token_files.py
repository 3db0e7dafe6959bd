"""Writes a corpus as files of token ids in document order, and reads them back.

A file holds blocks of whole documents, coded by :mod:`tripmill.llm.packed_ids`.
Files are Parquet, so that Spark commits them atomically and any store serves
them; a row is one block: its shard, the first token's place in the shard, the
ids and lengths of its documents, the word offsets and the words.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmill.llm.packed_ids import pack, unpack
from tripmill.llm.text_ids import KnownPieces, PieceIds, valid_texts
from tripmill.llm.wordbatch import text_slices
from tripmill.llm.workers import map_batches

BLOCK_IDS = 1 << 18
#: White space other than ASCII's, or no text at all.
OTHER_SPACE = r"[\x1c-\x1f\x{85}\p{Z}]|^$"
TEXT_BYTES = 16 << 20
BLOCKS = "shard int, first long, doc_ids array<long>, lengths array<long>, offsets array<long>, words binary"


class WordTokenizer:
    """A tokenizer of the ``tokenizers`` library that drops white space, with a cache in each worker.

    Its normaliser and its split pattern never look across ASCII white space, so
    pieces between it have the same ids alone as inside their text.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.known: KnownPieces | None = None

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "known": None}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids end."""
        if self.known is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.encode_special_tokens = True
            self.pattern = regex.compile(_split_pattern(json.loads(self.definition)["pre_tokenizer"]) + "| ")
            self.words = KnownPieces(self._word_ids)
            self.known = KnownPieces(self._piece_ids)
        return self.known.ids(pc.ascii_split_whitespace(texts))

    def _piece_ids(self, pieces: pa.Array) -> PieceIds:
        """Ids of distinct pieces: normalised and split in one call each, so that the model meets only distinct words.

        The library's whole pipeline tracks offsets that nobody needs here, at many times the cost.
        It still takes the few pieces that are empty or hold white space of other kinds.
        """
        plain = pc.invert(pc.match_substring_regex(pieces, OTHER_SPACE))
        text = self.tokenizer.normalizer.normalize_str(" ".join(pieces.filter(plain).to_pylist()))
        words = pa.array(self.pattern.findall(text), pa.string())
        ends = np.append(np.flatnonzero(pc.equal(words, " ").to_numpy(zero_copy_only=False)), len(words))
        together = plain.to_numpy(zero_copy_only=False)
        if len(ends) != together.sum():
            together = np.zeros(len(pieces), dtype=bool)
            words, ends = words[:0], ends[:0]
        # The space that ends a piece has no ids.
        ids, stops = self.words.ids(pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), words))
        alone = self.tokenizer.encode_batch_fast(pieces.filter(pa.array(~together)).to_pylist(), add_special_tokens=False)
        lengths = np.zeros(len(pieces), dtype=np.int32)
        lengths[together], lengths[~together] = np.diff(stops, prepend=0), [len(a.ids) for a in alone]
        starts = np.zeros(len(pieces), dtype=np.int32)
        starts[together] = stops - lengths[together]
        starts[~together] = len(ids) + np.cumsum(lengths[~together]) - lengths[~together]
        return np.concatenate([ids, np.array([i for a in alone for i in a.ids], dtype=np.uint32)]), starts, lengths

    def _word_ids(self, words: pa.Array) -> PieceIds:
        """Ids of distinct words by the model alone; a space has none."""
        letters = "\n".join(words.to_pylist()).encode().decode("latin-1").translate(BYTE_LETTERS).split(BYTE_LETTERS[ord("\n")])
        tokenize, space = self.tokenizer.model.tokenize, BYTE_LETTERS[ord(" ")]
        ids = [[t.id for t in tokenize(word)] if word != space else [] for word in letters] if len(words) else []
        lengths = np.fromiter(map(len, ids), np.int32, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, lengths.sum()), np.cumsum(lengths, dtype=np.int32) - lengths, lengths


def _split_pattern(pre_tokenizer: dict) -> str:
    return next(p["pattern"]["Regex"] for p in pre_tokenizer["pretokenizers"] if p["type"] == "Split")


def _letters_of_bytes() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: printable ones as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _letters_of_bytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 1) -> None:
    """Encodes every document, appends ``end_id``, and writes all ids in ascending order of ``doc_id``.

    A null text is empty: its only id is ``end_id``. A null ``doc_id`` comes first; rows that share
    an id stay next to each other, ordered by their texts. An empty table gives a folder without blocks.
    Long texts are encoded whole. Columns other than ``doc_id`` and ``text`` are not written.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(WordTokenizer(file.read()))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, place = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        waiting: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            words, offsets = pack(waiting)
            row = [shard, place, doc_ids, [len(d) for d in waiting], offsets.tolist(), words.astype("<u8").tobytes()]
            kinds = [pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=["shard", "first", "doc_ids", "lengths", "offsets", "words"])

        for batch in batches:
            for part in text_slices(batch, "text", TEXT_BYTES):
                ids, ends = sent.value.encode(valid_texts(part.column("text")))
                each = np.split(np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1))
                for doc_id, document in zip(part.column("doc_id").to_pylist(), each):
                    doc_ids.append(doc_id)
                    waiting.append(document)
                    size += len(waiting[-1])
                    if size >= BLOCK_IDS:
                        yield block()
                        place += size
                        doc_ids, waiting, size = [], [], 0
        if waiting:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(in_order, blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Blocks of the files, with ``start``: how many ids all earlier blocks hold."""
    files = spark.read.schema(BLOCKS).parquet(path)
    # One row for each file, so this running sum over the shards is small.
    shards = files.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return files.join(F.broadcast(starts), "shard").withColumn("start", F.col("before") + F.col("first")).drop("before")


def document_tokens(blocks: DataFrame) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of its decoded ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, lengths, offsets, words, start in zip(*(c.to_pylist() for c in batch.columns)):
                n = np.array(lengths, dtype=np.int64)
                ids = unpack(np.frombuffer(words, dtype="<u8"), np.array(offsets), n).astype("<u4")
                ends = np.cumsum(n)
                crcs = [zlib.crc32(ids[e - k : e].tobytes()) for e, k in zip(ends.tolist(), lengths)]
                columns = [doc_ids, start + ends - n, n, crcs]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_batches(blocks.select("doc_ids", "lengths", "offsets", "words", "start"), documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
