"""Row fingerprints: compact stand-ins for whole rows in shuffles and streaming state.

Exact duplicate removal, version counting and streaming deduplication compare whole
rows, review text included. Shuffling or storing the text itself is the dominant cost at
scale, so these operators compare a 128-bit fingerprint of the columns they do not
otherwise need. Equal rows always get equal fingerprints; two different rows share one
with probability about 2^-128 per pair (for 10^11 rows, below 10^-16 over the table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two independent 64-bit hash chains; the leading constant selects the chain.
_CHAINS = (0x6A09E667, 0x3C6EF372)


def fingerprint_parts(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of the listed columns, null-aware (null differs from any value)."""
    parts: list[Column] = []
    for name in columns:
        c = F.col(f"`{name}`")
        parts += [c, c.isNull()]
    return [F.xxhash64(F.lit(seed), *parts) for seed in _CHAINS]


def fingerprint(columns: Sequence[str]) -> Column:
    """The 128-bit fingerprint of the listed columns as a struct of two longs."""
    h1, h2 = fingerprint_parts(columns)
    return F.struct(h1.alias("h1"), h2.alias("h2"))
