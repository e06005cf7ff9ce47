"""Multi-valued term columns (conditions, interventions, subject headings)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cleaning import PLACEHOLDERS, col


def term_items(c: str | Column) -> Column:
    """Pipeline items of a comma list: split at every comma, spaces trimmed, placeholders
    dropped.  Case, inner spacing and Unicode form are kept, so items compare byte for byte.
    A NULL list gives an empty array."""
    parts = F.transform(F.split(F.coalesce(col(c), F.lit("")), ","), lambda x: F.trim(x))
    return F.filter(parts, lambda x: ~F.lower(x).isin(*PLACEHOLDERS))


def explode_terms(df: DataFrame, source: str, name: str, keep: list[str] | None = None) -> DataFrame:
    """One row per pipeline item of ``source``, in column ``name``, beside the ``keep`` columns."""
    keep = keep or []
    return df.select(*keep, F.explode(term_items(source)).alias(name))
