"""Cutting the inventory down to a small working subset.

The full inventory is cut to a manageable sample for development and
sharing.  A tree is kept or dropped as a whole (all its deliveries go
together) by a hash of its id, so the sample is deterministic for a seed,
needs no shuffle and no count of the input, and keeps every district, park
and species in proportion on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The working sample keeps about 30,000 of about 800,000 trees.
WORKING_FRACTION = 30_000 / 800_000

_MASK = 0x7FFFFFFFFFFFFFFF


def unit_hash(*columns: Column | str, seed: int = 0) -> Column:
    """A deterministic pseudo-random number in [0, 1) per row, from the given columns."""
    bits = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in columns], F.lit(seed)).bitwiseAND(F.lit(_MASK))
    return bits.cast("double") / float(2**63)


def sample_inventory(trees: DataFrame, fraction: float = WORKING_FRACTION, seed: int = 42) -> DataFrame:
    """Every record of about ``fraction`` of the trees, chosen by a hash of the tree id."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    return trees.filter(unit_hash("cod_num", seed=seed) < F.lit(fraction))
