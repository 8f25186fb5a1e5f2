"""Code predicates: comparisons on trimmed, upper-cased code text.

Codes in the sources arrive in mixed case and with padding, so every rule
compares ``upper(trim(code))`` unless it says raw.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(c: Column | str) -> Column:
    """Trimmed, upper-cased code text."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def code_in(c: Column | str, values: Iterable[str]) -> Column:
    """``upper(trim(c)) IN values``; a null code is neither in nor out."""
    return norm(c).isin(list(values))


def not_in_keep_null(c: Column | str, values: Iterable[str]) -> Column:
    """Exclusion that keeps null codes."""
    n = norm(c)
    return n.isNull() | ~n.isin(list(values))


def contains_word(word: str) -> str:
    """The ``~W`` shorthand of the bucket rules: ``LIKE 'CT%W%'``."""
    return f"CT%{word}%"
