"""Column expressions for the two cleaning rule sets.

*Pipeline rules* build the curated model: they trim spaces only (U+0020), keep inner
spacing, and treat a short list of words as missing values.  *Helper rules* are the
stricter, lenient-on-input variant: every Unicode whitespace run collapses to one
space before anything else is decided.  Both are plain Catalyst expressions, so they
run inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values that mean "missing" once trimmed and lower-cased (both rule sets).
PLACEHOLDERS = ("", "unknown", "na", "n/a", "none", "null")

# Whitespace collapsed in free text under the pipeline rules: space, tab, LF, CR, VT, FF.
PIPELINE_SPACE_RUN = "[ \\t\\n\\r\\x0B\\f]+"

# Whitespace collapsed under the helper rules: every Unicode white space character
# plus the information separators U+001C..U+001F.
HELPER_SPACE_RUN = "(?U)[\\s\\x1C-\\x1F]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- pipeline rules


def trim_spaces(c: str | Column) -> Column:
    """Strip U+0020 from both ends; tabs and newlines stay."""
    return F.trim(col(c))


def is_placeholder(c: str | Column) -> Column:
    """True when the value is NULL or a placeholder word after trimming spaces."""
    c = col(c)
    return c.isNull() | F.lower(F.trim(c)).isin(*PLACEHOLDERS)


def blank_to_null(c: str | Column) -> Column:
    """Trim spaces and turn only the empty result into NULL (``Unknown`` survives)."""
    t = F.trim(col(c))
    return F.when(t != F.lit(""), t)


def placeholder_to_null(c: str | Column) -> Column:
    """NULL for placeholders, otherwise the value with spaces trimmed."""
    return F.when(~is_placeholder(c), F.trim(col(c)))


def category_code(c: str | Column) -> Column:
    """Placeholder to NULL, else trimmed, each space to ``_`` and upper-cased."""
    return F.when(~is_placeholder(c), F.upper(F.translate(F.trim(col(c)), " ", "_")))


def clean_free_text(c: str | Column) -> Column:
    """Placeholder to NULL, else trimmed and every whitespace run made one space."""
    return F.when(~is_placeholder(c), F.regexp_replace(F.trim(col(c)), PIPELINE_SPACE_RUN, " "))


# ---------------------------------------------------------------- helper rules


def squish(c: str | Column) -> Column:
    """Collapse every Unicode whitespace run to one space and strip both ends."""
    return F.trim(F.regexp_replace(col(c), HELPER_SPACE_RUN, " "))


def scrub(c: str | Column) -> Column:
    """Squish, then NULL when the lower-cased result is a placeholder word."""
    s = squish(c)
    return F.when(~F.lower(s).isin(*PLACEHOLDERS), s)


def standardize(c: str | Column) -> Column:
    """Scrub, upper-case (full Unicode mapping), then each space to ``_``."""
    return F.translate(F.upper(scrub(c)), " ", "_")


def fold_name(c: str | Column) -> Column:
    """Case- and spacing-insensitive form of a name: squished and lower-cased."""
    return F.lower(squish(c))


def with_term_list(df: DataFrame, source: str, out: str) -> DataFrame:
    """``df`` with ``out``: the ordered list of clean items of ``source`` without
    case-insensitive repeats; a NULL or placeholder value gives ``[]``.

    Items are split at commas, squished, and dropped when empty or placeholders.  An
    item whose lower case equals an earlier item's is dropped, keeping the first
    spelling.  Intermediate arrays are materialized as columns so the higher-order
    functions refer to attributes and never re-evaluate the cleaning per element.
    """
    scrubbed = scrub(source)
    parts = F.transform(F.split("_scrubbed", ","), lambda x: squish(x))
    staged = (
        df.withColumn("_scrubbed", scrubbed)
        .withColumn("_parts", F.filter(parts, lambda x: ~F.lower(x).isin(*PLACEHOLDERS)))
        .withColumn("_lowered", F.transform("_parts", lambda x: F.lower(x)))
    )
    firsts = F.filter("_parts", lambda x, i: F.array_position(F.col("_lowered"), F.lower(x)) == i + 1)
    empty = F.array().cast("array<string>")
    return staged.withColumn(out, F.when(F.col("_scrubbed").isNull(), empty).otherwise(firsts)).drop(
        "_scrubbed", "_parts", "_lowered"
    )
