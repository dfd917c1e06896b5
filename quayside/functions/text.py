"""Text folding expressions: Unicode trimming, level names, error signatures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the ASCII separators \x1c-\x1f, as a Java regex class.
_SPACE = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"


def unicode_trim(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, no-break spaces included."""
    return F.regexp_replace(col, rf"^{_SPACE}+|{_SPACE}+$", "")


def fold_code(col: Column) -> Column:
    """Trimmed, lower-cased form of a category code (accents are kept)."""
    return F.lower(unicode_trim(col))


# Log levels from least to most severe.
LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")


def level_norm(level: Column) -> Column:
    """Level name trimmed and upper-cased, so 'Info', 'info ' and 'INFO' agree."""
    return F.upper(unicode_trim(level))


def level_rank(level: Column) -> Column:
    """0-based severity of a level name; null for names outside :data:`LEVELS`."""
    norm = level_norm(level)
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(LEVELS))):
        rank = F.when(norm == F.lit(name), F.lit(i)).otherwise(rank)
    return rank


def at_or_above(level: Column, min_level: str) -> Column:
    """True when ``level`` ranks at or above ``min_level`` or is not a known level name."""
    threshold = LEVELS.index(min_level.strip().upper())
    rank = level_rank(level)
    return rank.isNull() | (rank >= F.lit(threshold))


def error_signature(error: Column) -> Column:
    """The last non-blank line of an error text, trimmed, lower-cased, digit runs as '#'.

    Stack traces end with the exception line, which names the cause; folding digits
    merges messages that differ only in ids, counts or durations.
    """
    lines = F.split(error, r"\r\n|\r|\n")
    kept = F.filter(lines, lambda line: unicode_trim(line) != F.lit(""))
    last = F.element_at(kept, -1)
    return F.when(F.size(kept) > 0, F.regexp_replace(F.lower(unicode_trim(last)), "[0-9]+", "#"))
