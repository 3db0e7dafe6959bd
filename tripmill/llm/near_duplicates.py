"""Groups documents whose word shingles are alike, with DartMinHash signatures.

Equal texts are joined first. Signatures of the distinct texts are cut into
bands, and texts that share a band meet in a bucket. There the signatures rule
most pairs out and the shingles themselves decide the others. A bucket returns no
pairs, only as many links as connect its alike texts, so a group of a million
copies costs a million links at most. Large buckets are dealt to many tasks in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.columns import packed, unpacked
from tripmill.llm.components import connected
from tripmill.llm.dart_minhash import COORDINATES, mix, signatures
from tripmill.llm.shingles import similarity, text_shingles
from tripmill.llm.storage import stored
from tripmill.llm.wordbatch import with_text_columns
from tripmill.llm.workers import map_batches

LEAST_SIMILARITY = 0.8
ROWS = 5
BANDS = COORDINATES // ROWS
#: Of 100 coordinates, texts with a similarity of 0.8 agree in fewer only once in 50,000 times.
LEAST_AGREEMENT = 63
BLOCK = 1000
IDS_TO_BROADCAST = 2_000_000


def text_bands(texts: list[bytes]) -> dict[str, list]:
    """A 128-bit hash of each text's words, and the keys of its signature's bands; none for texts without words."""
    shingles, sizes = text_shingles(texts)
    table = signatures(shingles, sizes)
    keys = np.zeros((len(texts), BANDS), dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + table[:, i::ROWS] + np.arange(BANDS, dtype=np.uint64))
    return {
        "content": [xxhash.xxh3_128_digest(b" ".join(t.split())) for t in texts],
        "bands": [row if n else [] for row, n in zip(keys.view(np.int64), sizes)],
    }


def text_evidence(texts: list[bytes]) -> dict[str, list[bytes]]:
    """What a bucket needs to compare texts: 16 bits of each dart, and the sorted shingles as 32-bit hashes."""
    shingles, sizes = text_shingles(texts)
    marks = signatures(shingles, sizes).astype(np.uint16)
    ends = np.cumsum(sizes)
    short = [np.unique((shingles[e - n : e] >> np.uint64(32)).astype(np.uint32)) for e, n in zip(ends, sizes)]
    return {"marks": [m.tobytes() for m in marks], "shingles": [s.tobytes() for s in short]}


def bucket_links(rows: np.ndarray, chunks: np.ndarray, band: int, marks: np.ndarray, shingles: list[bytes], least: float) -> list[tuple[int, int]]:
    """Links that connect the alike texts of one bucket, or of two chunks of a large one.

    Pairs that already met in an earlier band are left to that bucket. With two chunks, only pairs across them count.
    """
    parent = list(range(len(rows)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    sets: dict[int, np.ndarray] = {}

    def set_of(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = np.frombuffer(shingles[i], dtype=np.uint32)
        return sets[i]

    links = []
    across = chunks.min() != chunks.max()
    for i in range(len(rows) - 1):
        same = marks[i + 1 :] == marks[i]
        near = same.sum(axis=1) >= LEAST_AGREEMENT
        if across:
            near &= chunks[i + 1 :] != chunks[i]
        near = np.flatnonzero(near)
        if band and len(near):
            earlier = same[near].reshape(len(near), BANDS, ROWS)[:, :band].all(axis=2).any(axis=1)
            near = near[~earlier]
        for j in (near + i + 1).tolist():
            a, b = find(i), find(j)
            if a != b and similarity(set_of(i), set_of(j)) >= least:
                parent[max(a, b)] = min(a, b)
                links.append((int(rows[i]), int(rows[j])))
    return links


def _links(buckets: DataFrame, least: float) -> DataFrame:
    """Runs :func:`bucket_links` on each bucket; the rows of one lie together."""

    def links(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(parts).combine_chunks()
        marks = np.frombuffer(b"".join(part["marks"].to_pylist()), dtype=np.uint16).reshape(part.num_rows, COORDINATES)
        found = bucket_links(part["row"].to_numpy(), part["chunk"].to_numpy(), part["band"][0].as_py(), marks, part["shingles"].to_pylist(), least)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = batch["bucket"].to_numpy()
            if held and held[-1]["bucket"][0].as_py() != bucket[0]:
                yield from links(held)
                held = []
            cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                held.append(batch.slice(start, end - start))
                if end < len(bucket):
                    yield from links(held)
                    held = []
        if held:
            yield from links(held)

    return map_batches(buckets, run, "a long, b long")


def _by_row(large: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Joins on ``row``; the stored ``ids`` go to every task only if they are few."""
    return large.join(F.broadcast(ids) if ids.count() <= IDS_TO_BROADCAST else ids, "row", how)


def _buckets(texts: DataFrame) -> DataFrame:
    """``row, band, chunk, bucket`` of all texts that share a band with another. Buckets over ``BLOCK`` texts become pairs of chunks."""
    members = texts.select("row", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = members.join(shared, ["band", "key"]).withColumn("chunk", F.pmod(F.xxhash64("row"), chunks).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    return met.select("row", "band", "chunk", F.xxhash64("band", "key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("bucket"))


def _classes(docs: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """The documents with a ``row`` number each, as stored, and ``row, doc_id, class_id, is_first`` for every row."""
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    rows = stored(with_text_columns(numbered, text_bands, "content binary, bands array<long>"), "signatures")
    texts = rows.groupBy("content").agg(F.min("row").alias("row"), F.first("bands").alias("bands"))

    buckets = stored(_buckets(texts), "buckets")
    met = stored(buckets.select("row").distinct(), "bucket-texts")
    evidence = with_text_columns(_by_row(rows.select("row", "text"), met, "left_semi"), text_evidence, "marks binary, shingles binary", keep=["row"])
    links = _links(buckets.join(evidence, "row").repartition("bucket").sortWithinPartitions("bucket", "row"), least)

    roots = connected(links).withColumnRenamed("node", "text_row")
    owners = rows.select("row", "doc_id", "content").join(texts.select("content", F.col("row").alias("text_row")), "content")
    owned = stored(owners.join(roots, "text_row", "left").select("row", "doc_id", F.coalesce("root", "text_row").alias("root")), "classes")
    first = owned.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    classes = owned.join(first, "root").select("row", "doc_id", F.col("first.doc_id").alias("class_id"), (F.col("first.row") == F.col("row")).alias("is_first"))
    return rows, classes


def duplicate_classes(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``doc_id, class_id, is_first`` of every document.

    Documents belong to one class if a chain of texts connects them whose five-word shingles, counted as
    often as they occur, have a Jaccard similarity of ``least`` or more. ``class_id`` is the smallest ``doc_id`` of
    the class, and ``is_first`` marks one document of each. Texts of one to four words are alike only if
    their words are equal; null texts, empty ones and those of white space alone are copies of each other.
    Rows may share a ``doc_id`` or have none: each is a document, and a class without ids has a null ``class_id``.
    Long texts are compared whole. Other columns are left out, and an empty table gives no rows.
    """
    return _classes(docs.select("doc_id", "text"), least)[1].drop("row")


def without_near_duplicates(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The first document of each class, as :func:`duplicate_classes` tells them, with all columns of ``docs``."""
    rows, classes = _classes(packed(docs, "doc_id"), least)
    repeated = stored(classes.where(~F.col("is_first")).select("row"), "repeated")
    return unpacked(_by_row(rows, repeated, "left_anti"), docs.columns)
