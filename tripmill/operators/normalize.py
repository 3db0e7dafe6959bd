"""Bring trip files of differing schemas to one canonical shape.

Raw monthly files disagree on names (``tpep_`` vs ``lpep_`` timestamps), on
case and on types (``passenger_count`` is an integer in some files and a double
in others). Resolution happens once per *schema*, never per row: a frame whose
rows all share one schema is renamed and cast with plain projections, and the
frames are then unioned by name. Alias priority is per file, so candidate
columns are never coalesced row by row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.contract import CANONICAL, TAXI, TripContract

FILE_COLUMN = "source_file"


def resolve_columns(
    columns: Sequence[str], contract: TripContract = TAXI
) -> dict[str, str | None]:
    """Canonical column -> the stored column that supplies it, or None.

    The first alias present wins; names are compared without regard to case and
    the stored spelling is returned.
    """
    by_lower: dict[str, str] = {}
    for name in columns:
        by_lower.setdefault(name.lower(), name)
    resolved: dict[str, str | None] = {}
    for canonical, candidates in contract.aliases:
        resolved[canonical] = next(
            (by_lower[c.lower()] for c in candidates if c.lower() in by_lower), None
        )
    return resolved


def missing_required(
    columns: Sequence[str], contract: TripContract = TAXI
) -> list[str]:
    """Required canonical columns that no stored column supplies, in contract order."""
    resolved = resolve_columns(columns, contract)
    return [c for c in contract.required if resolved[c] is None]


class MissingColumnsError(ValueError):
    def __init__(self, missing: list[str], available: Sequence[str]):
        super().__init__(
            f"missing required trip columns {missing}; available columns: {list(available)}"
        )
        self.missing = missing


def normalize(
    df: DataFrame,
    contract: TripContract = TAXI,
    file_column: str = FILE_COLUMN,
    keep_other_columns: bool = True,
) -> DataFrame:
    """Rename and cast one schema group's columns to the canonical trip shape.

    ``df`` holds rows that share one stored schema plus ``file_column``. The
    canonical columns come first with their canonical types; a missing optional
    column becomes its default constant; every other stored column is kept
    unchanged (unless ``keep_other_columns`` is False). A stored column whose
    name collides with a canonical name but was not chosen is dropped, so the
    rename is never ambiguous.
    """
    stored = [c for c in df.columns if c != file_column]
    resolved = resolve_columns(stored, contract)
    missing = [c for c in contract.required if resolved[c] is None]
    if missing:
        raise MissingColumnsError(missing, stored)

    chosen = {v for v in resolved.values() if v is not None}
    canonical_lower = {c.lower() for c in CANONICAL}
    projections = [F.col(file_column)]
    for canonical in CANONICAL:
        source = resolved.get(canonical)
        target_type = contract.type_of(canonical)
        if source is None:
            default = contract.default_of(canonical)
            projections.append(F.lit(default).cast(target_type).alias(canonical))
        else:
            projections.append(F.col(f"`{source}`").try_cast(target_type).alias(canonical))
    if keep_other_columns:
        for name in stored:
            if name in chosen or name.lower() in canonical_lower:
                continue
            projections.append(F.col(f"`{name}`"))
    return df.select(*projections)


def combine(frames: Iterable[DataFrame]) -> DataFrame:
    """Union normalised frames by name; a column absent from a frame is null there."""
    frames = list(frames)
    if not frames:
        raise ValueError("no trip frames to combine")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def normalize_all(
    frames: Iterable[DataFrame],
    contract: TripContract = TAXI,
    file_column: str = FILE_COLUMN,
    keep_other_columns: bool = True,
) -> DataFrame:
    """Normalise each schema group and union them into one trip frame."""
    return combine(
        normalize(f, contract, file_column, keep_other_columns) for f in frames
    )
