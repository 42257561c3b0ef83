"""Deterministic train / held-out assignment by a hash of each row's key.

A hash of the key decides membership, so the split is the same on every run, every cluster
size and every partitioning, and needs no shuffle or sort.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def held_out(key_cols: list[str], test_pct: int = 20, seed: int = DEFAULT_SEED) -> Column:
    """True for about ``test_pct`` % of keys (the held-out rows), false for the rest."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(100))
    return bucket < F.lit(test_pct)
