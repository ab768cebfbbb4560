"""Splitting rows into learning and held-out rows by a checksum of their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the id as text leaves ``part`` when divided by ``parts``.

    A null id is never held out.
    """
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))
