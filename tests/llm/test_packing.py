"""Packed sequences against the tokenizers library, and plans against what a histogram allows. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmill.llm import packing
from tripmill.llm.byte_bpe import default_ranks, read_ranks
from tripmill.llm.length_patterns import best_fit, sequence_plan
from tripmill.llm.text_ids import ByteLevelIds, KnownPieces, valid_texts


def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_flat_ids_equal_the_tokenizers_library():
    rng = random.Random(5)
    parts = ["a", "b", " ", "  ", "\n", "\t", "　", "\xa0", "é", "日", "'s", "'", "1", "23", ".", "!", "\x00", "\x85", "\x1c", "İ", "😀", "ß", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(5000)] + ["", None, "x" * 9000, " " * 5000, "\n" * 5000 + "a"]
    encoder = ByteLevelIds(read_ranks(default_ranks()))
    want = [e.ids for e in library().encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for _ in range(2):
        ids, ends = encoder.encode(valid_texts(pa.array(texts)))
        assert [part.tolist() for part in np.split(ids, ends)[:-1]] == want
        # From here on every second batch finds no pieces from before.
        encoder.known = KnownPieces(encoder._piece_ids, most=10)


def test_invalid_bytes_become_replacement_characters():
    assert valid_texts(pa.array([b"a\xffb", None], pa.binary())).to_pylist() == ["a�b", ""]


def test_plans_use_up_any_histogram():
    rng = np.random.default_rng(2)
    for capacity in (1, 2, 16, 300):
        for n in (0, 1, 7, 60, 5000):
            histogram = np.bincount(rng.integers(1, capacity + 1, n), minlength=capacity + 1)
            used = np.zeros_like(histogram)
            plan = sequence_plan(histogram)
            for lengths, times in plan:
                assert times > 0 and sum(length * each for length, each in lengths) <= capacity
                for length, each in lengths:
                    used[length] += each * times
            assert (used == histogram).all()
            assert sum(times for _, times in plan) <= 1.03 * sum(times for _, times in best_fit(histogram)) + 1


def test_lengths_of_texts_fill_sequences_without_gaps():
    lengths = np.random.default_rng(3).lognormal(6, 1, 20_000).astype(int).clip(1, 2048)
    histogram = np.bincount(lengths, minlength=2049)
    assert sum(times for _, times in sequence_plan(histogram)) <= -(-lengths.sum() // 2048) + 1


def test_packed_sequences_hold_all_ids(spark):
    rng = random.Random(9)
    sizes = [*(rng.randrange(60) for _ in range(300)), 400, 64, 63, 65]
    texts = [" ".join(rng.choice(["river", "stone", "garden", "ünder"]) for _ in range(n)) for n in sizes] + [None, "", "same", "same"]
    rows = [(i if i % 9 else None, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int, offset string").repartition(5)
    placed = packing.with_sequences(packing.token_pieces(docs, capacity=64), capacity=64).cache()
    want = sorted([*e.ids, 0] for e in library().encode_batch([t or "" for t in texts], add_special_tokens=False))

    pieces = placed.collect()
    assert all(r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids) for r in pieces)
    assert all(r.length == 64 for r in pieces if r.piece) and sum(r.length for r in pieces) == sum(map(len, want))
    assert {r.start for r in pieces if r.piece == 0} == {0}
    by_sequence = {}
    for r in pieces:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(by_sequence) <= sum(map(len, want)) // 64 + 3

    # Long documents come back from their pieces, the others from the sequences.
    joined = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.joined_sequences(placed).collect()}
    parts = {}
    for r in pieces:
        parts.setdefault(r.doc_id, []).append((r.start, joined[r.sequence_id][r.offset : r.offset + r.length]))
    got = [sum((ids for _, ids in sorted(p)), []) for i, p in parts.items() if i is not None]
    assert sorted(got) == sorted([*library().encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows if i is not None)
    assert packing.with_sequences(packing.token_pieces(docs.where("false"))).count() == 0


def test_a_single_length_over_many_tasks(spark):
    rows = spark.range(10_000).select(F.col("id"), F.lit(3).alias("length"), F.lit(0).alias("sequence_id")).repartition(20)
    placed = packing.with_sequences(rows, capacity=10)
    assert placed.select("sequence_id", "offset").distinct().count() == 10_000
    assert placed.agg(F.max("sequence_id"), F.max("offset")).first()[:] == (3333, 6)
