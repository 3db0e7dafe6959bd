"""Deals rows to shards in a reproducible random order that can be computed row by row.

Every row gets its number in the table's own order. A Feistel network permutes
the numbers, and a row's place in the permuted order gives its shard and its
slot there. No row has to know where any other went, and anyone with the row
count and the seed can say which number lies in which slot.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 4
ROWS_PER_BIN = 200_000
#: Multipliers and modulus of the round function; products stay below 2**63.
MODULUS = (1 << 31) - 1


class RowPermutation:
    """A permutation of ``0 .. n - 1``: a Feistel network over pairs of digits, with cycle walking.

    A number is two digits to the base ``side``, the least base whose square
    reaches ``n``. The few pairs from ``n`` on are walked over: a number that
    lands on one is permuted again. How often that can happen in a row is known
    beforehand, because only about ``2 * side`` such pairs exist.
    """

    def __init__(self, n: int, seed: int = 0):
        self.n = n
        self.side = max(1, math.isqrt(max(0, n - 1)) + 1)
        random = np.random.default_rng(seed)
        self.keys = [tuple(int(k) for k in random.integers(1, MODULUS, 3)) for _ in range(ROUNDS)]
        self.walks = self._longest_walk()

    def _round(self, digit, key: tuple[int, int, int]):
        """A hash of one digit, for integers, arrays and columns alike."""
        a, b, c = key
        mixed = (digit % MODULUS * a + b) % MODULUS
        return (mixed * (mixed % 65536 + c % 65536 + 1) + c) % MODULUS % self.side

    def once(self, number):
        """One pass through the network, on integers or arrays."""
        left, right = number // self.side, number % self.side
        for key in self.keys:
            left, right = right, (left + self._round(right, key)) % self.side
        return left * self.side + right

    def _longest_walk(self) -> int:
        beyond = np.arange(self.n, self.side**2, dtype=np.int64)
        # Only a walk that starts at a row matters, and it enters where no other pair beyond leads.
        beyond = np.setdiff1d(beyond, self.once(beyond))
        walks = 0
        while len(beyond):
            walks += 1
            beyond = self.once(beyond)
            beyond = beyond[beyond >= self.n]
        return walks

    def place(self, number: int) -> int:
        """Where a row number goes."""
        number = self.once(number)
        while number >= self.n:
            number = self.once(number)
        return number

    def with_place(self, rows: DataFrame, number: str, place: str) -> DataFrame:
        """Adds ``place``, the permuted ``number``, with column expressions only."""
        rows = self._pass(rows.withColumn(place, F.col(number)), place, F.lit(True))
        for _ in range(self.walks):
            rows = self._pass(rows, place, F.col(place) >= self.n)
        return rows

    def _pass(self, rows: DataFrame, place: str, where: Column) -> DataFrame:
        rows = rows.withColumns({"__left": F.floor(F.col(place) / self.side), "__right": F.col(place) % self.side})
        for key in self.keys:
            digit = (F.col("__left") + self._round(F.col("__right"), key)) % self.side
            rows = rows.withColumns({"__left": F.col("__right"), "__right": digit})
        return rows.withColumn(place, F.when(where, F.col("__left") * self.side + F.col("__right")).otherwise(F.col(place))).drop("__left", "__right")


def with_row_number(rows: DataFrame, order: list[str], n: int, name: str = "row_number") -> DataFrame:
    """Numbers all rows from 0 without sorting them in one place.

    Rows fall into bins by a hash of their order columns. A bin is numbered alone, and the counts
    of the bins before it are added. The numbers depend on the rows only, not on their files.
    """
    bins = max(32, -(-n // ROWS_PER_BIN))
    binned = rows.withColumn("__bin", F.pmod(F.xxhash64(*order), F.lit(bins)))
    sizes = binned.groupBy("__bin").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each bin: one for every 200,000 rows of the table.
    starts = sizes.select("__bin", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy("__bin").orderBy(*order))
    return binned.withColumn("__within", within).join(F.broadcast(starts), "__bin").withColumn(name, F.col("__start") + F.col("__within") - 1).drop("__bin", "__start", "__within")


def with_shards(rows: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """Adds ``row_number``, ``shard`` and ``slot`` to every row; existing columns of these names are replaced.

    Shard sizes differ by one row at most, and slots count from 0 without gaps. ``order`` names
    columns that tell rows apart; rows equal in all of them may trade places. An empty table stays
    empty. Nulls in the order columns are values like any other.
    """
    rows = rows.drop("row_number", "shard", "slot")
    n = rows.count()
    placed = RowPermutation(n, seed).with_place(with_row_number(rows, order, n), "row_number", "__place")
    return placed.withColumns({"shard": (F.col("__place") % shards).cast("int"), "slot": F.floor(F.col("__place") / shards)}).drop("__place")
