"""Column expressions over whole texts: words, word shingles, lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda of a higher-order function the optimizer may put the defining
    expression itself, and evaluate it again for every element; a lambda variable is
    evaluated once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def shingle_hashes(tokens: Column, size: int) -> Column:
    """XXH64 (seed 42) of each run of ``size`` words joined by spaces, repeats included.

    A text of fewer words has one shingle, its whole word sequence; no words, no shingle.
    """
    def hashed(w: Column) -> Column:
        every = F.transform(w, lambda x, i: F.xxhash64(
            F.concat_ws(" ", x, *[F.get(w, i + k) for k in range(1, size)])))
        return F.slice(every, 1, F.greatest(F.size(w) - (size - 1), F.lit(1)))
    return let(tokens, hashed)


def keep_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` reduced to the columns of ``like``, in their order."""
    return df.select(*[F.col(f"`{c}`") for c in like.columns])
