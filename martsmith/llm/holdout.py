"""The split between rows a model may learn from and rows that test it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no model learns from.

    The fold depends on the id alone, so it is the same in every run.  A null
    id has no fold and counts as held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))
