"""Text normalisation expressions, all evaluated inside the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of two or more Unicode letters, digits or underscores: the word tokens
# of the TF-IDF vectoriser.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(c: Column | str) -> Column:
    """Trim and collapse every run of Unicode white space to one space."""
    return F.regexp_replace(F.regexp_replace(col_of(c), r"(?U)\s+", " "), r"^ | $", "")


def drop_final_s(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), "s$", "")


def normalize_phrase(c: Column | str) -> Column:
    """Lower-case, trim, collapse white space and drop one final 's'."""
    return drop_final_s(collapse_ws(F.lower(col_of(c))))


def has_visible_char(c: Column | str) -> Column:
    """True when the text holds a character that is not Unicode white space."""
    return col_of(c).rlike(r"(?U)\S")


def split_list(c: Column | str, sep: str = ",") -> Column:
    """Split a delimited list, trim each piece and drop empty pieces."""
    parts = F.split(col_of(c), re.escape(sep))
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != F.lit(""))


def sorted_words(c: Column | str) -> Column:
    """Split on white space, sort the words by code point and join with single spaces."""
    words = F.filter(F.split(col_of(c), r"(?U)\s+"), lambda x: x != F.lit(""))
    return F.array_join(F.array_sort(words), " ")


def file_name(c: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(col_of(c), r"([^/]*)$", 1)


def file_stem(c: Column | str) -> Column:
    """The file name without its last extension."""
    return F.regexp_replace(file_name(c), r"\.[^.]*$", "")


def snake_case(name: str) -> str:
    """Header to column name: lower-case, each run of other characters to one '_'."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def or_empty(c: Column | str) -> Column:
    """The value as text, with null printed as empty text."""
    return F.coalesce(col_of(c).cast("string"), F.lit(""))
