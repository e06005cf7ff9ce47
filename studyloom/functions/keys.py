"""Business keys that identify a study across export rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cleaning import col, scrub

KEY_SEPARATOR = "||"


def pipeline_key(title: str | Column, organization: str | Column, start_date_raw: str | Column) -> Column:
    """MD5 of title, sponsor and raw date text: NULL as '', spaces trimmed, lower-cased.

    The raw date text is part of the key, so ``2024-03`` and ``2024-03-01`` are two
    studies.  Each part is coalesced first because ``concat_ws`` would skip a NULL and
    drop its separator.
    """
    parts = [F.lower(F.trim(F.coalesce(col(p), F.lit("")))) for p in (title, organization, start_date_raw)]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def helper_key(title: str | Column, organization: str | Column, start_date_raw: str | Column) -> Column:
    """MD5 of the helper-cleaned parts: whitespace squished, placeholders as '', lower-cased."""
    parts = [F.lower(F.coalesce(scrub(p), F.lit(""))) for p in (title, organization, start_date_raw)]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
