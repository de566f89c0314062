"""Text expressions: lengths, word counts, pattern counts, word sets and term extraction.

All expressions run inside the JVM (no Python per row). Character classes are written so that the
Java regex engine agrees with the usual Python definitions: a word character is a letter, a digit
or '_'; white space is Java's ``\\s`` plus U+001C..U+001F, U+0085 and every Unicode separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundscope.functions.numeric import col_

NON_WORD = r"[^\p{L}\p{N}_]"
WORD_RUN_2 = r"[\p{L}\p{N}_]{2,}"
WHITE_SPACE = r"[\s\x1c-\x1f\x85\p{Z}]"
NON_SPACE_RUN = r"[^\s\x1c-\x1f\x85\p{Z}]+"
UPPER_LETTER = r"\p{Lu}"


def nan_if_null(c: str | Column) -> Column:
    """The text, or the word 'nan' for a missing value (how a missing value reads as text)."""
    return F.coalesce(col_(c).cast("string"), F.lit("nan"))


def empty_if_null(c: str | Column) -> Column:
    return F.coalesce(col_(c).cast("string"), F.lit(""))


def char_length(c: str | Column) -> Column:
    """Number of Unicode code points, a missing value counting as 'nan' (3)."""
    return F.length(nan_if_null(c)).cast("int")


def blank_word_count(c: str | Column) -> Column:
    """Parts when splitting on the single blank: '' gives 1, a run of k blanks adds k-1 empty parts."""
    return F.size(F.split(nan_if_null(c), " ", -1)).cast("int")


def whitespace_word_count(c: str | Column) -> Column:
    """Non-empty pieces when splitting on runs of white space."""
    return F.regexp_count(empty_if_null(c), F.lit(NON_SPACE_RUN)).cast("int")


def upper_count(c: str | Column) -> Column:
    """Characters in the Unicode upper-case letter category."""
    return F.regexp_count(empty_if_null(c), F.lit(UPPER_LETTER)).cast("int")


def pattern_count(lowered: Column, pattern: str) -> Column:
    """Non-overlapping left-to-right matches of a regular expression."""
    return F.regexp_count(lowered, F.lit(pattern)).cast("int")


def join_essays(*essays: str | Column) -> Column:
    """Essays joined by one blank, a missing essay written as 'nan'."""
    return F.concat_ws(" ", *[nan_if_null(e) for e in essays])


def merged_essays(e1: str | Column, e2: str | Column, e3: str | Column, e4: str | Column) -> tuple[Column, Column]:
    """Two texts from the old four-essay and new two-essay forms.

    Where essay 4 is missing, essays 2 and 4 swap (both read the original values); then missing
    essays 2 and 3 become ''. text_1 = essay_1 + ' ' + essay_2 and text_2 = essay_3 + ' ' + essay_4;
    a missing essay 1 or essay 4 leaves its text missing.
    """
    e1, e2, e3, e4 = col_(e1), col_(e2), col_(e3), col_(e4)
    swap = e4.isNull()
    new2 = F.when(swap, e4).otherwise(e2)
    new4 = F.when(swap, e2).otherwise(e4)
    new2 = F.coalesce(new2, F.lit(""))
    new3 = F.coalesce(e3, F.lit(""))
    return F.concat(e1, F.lit(" "), new2), F.concat(new3, F.lit(" "), new4)


def word_set(c: str | Column) -> Column:
    """Set of lower-cased pieces between non-word characters; the empty piece is a member when a
    split yields one (leading, trailing or adjacent separators, or an empty text)."""
    return F.array_distinct(F.split(F.lower(empty_if_null(c)), NON_WORD, -1))


def common_word_count(a: str | Column, b: str | Column) -> Column:
    return F.size(F.array_intersect(word_set(a), word_set(b))).cast("int")


def terms(c: str | Column) -> Column:
    """Lower-cased maximal runs of two or more letters, digits or '_' (in text order)."""
    return F.regexp_extract_all(F.lower(empty_if_null(c)), F.lit(WORD_RUN_2), F.lit(0))


def split_tokens(c: str | Column) -> Column:
    """Pieces between non-word characters with empty pieces dropped (in text order)."""
    return F.filter(F.split(empty_if_null(c), NON_WORD, -1), lambda t: t != F.lit(""))


def category_tokens(c: str | Column) -> Column:
    """Lower-cased comma-separated tokens, untrimmed; a missing value gives the single token ''."""
    return F.split(F.lower(F.coalesce(col_(c), F.lit(""))), ",", -1)


# Largest table that joins send whole to every executor.
BROADCAST_BYTES = 64 << 20


def row_bytes(*columns: str) -> Column:
    """Size of a row with these text columns: their bytes, and 32 for the row itself."""
    return sum((F.coalesce(F.octet_length(c), F.lit(0)).cast("long") for c in columns), F.lit(32).cast("long"))
