"""Column expressions for cleaning identifier-keyed text.

Every function here returns a ``Column`` built from Spark's own SQL
functions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex fragments for white space under Unicode rules: Java's (?U) flag
# makes \s match every Unicode white-space character, not only ASCII.
_LEADING_WS = r"(?U)^\s+"
_TRAILING_WS = r"(?U)\s+$"


def quote_regex(literal: str) -> str:
    """Quote ``literal`` so that Java's regex engine matches it verbatim."""
    return r"\Q" + literal.replace(r"\E", r"\E\\E\Q") + r"\E"


def split_literal(col: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty pieces (null stays null)."""
    return F.split(col, quote_regex(sep), -1)


def nullify(col: Column, sentinel: str) -> Column:
    """Null a cell exactly equal to ``sentinel``; other values pass."""
    return F.nullif(col, F.lit(sentinel))


def nullify_containing(col: Column, text: str) -> Column:
    """Null a text cell that contains ``text`` anywhere (case-sensitive)."""
    return F.when(~F.contains(col, F.lit(text)), col)


def replace_literal(col: Column, old: str, new: str) -> Column:
    """Replace every occurrence of a literal."""
    return F.replace(col, F.lit(old), F.lit(new))


def after_last(col: Column, sep: str) -> Column:
    """Text after the last ``sep``; the whole text when ``sep`` is absent."""
    return F.substring_index(col, sep, -1)


def before_first(col: Column, sep: str) -> Column:
    """Text before the first ``sep``; null when ``sep`` is absent."""
    pos = F.instr(col, sep)
    return F.when(pos > 0, col.substr(F.lit(1), pos - 1))


def after_first(col: Column, sep: str) -> Column:
    """Text after the first ``sep``; the whole text when ``sep`` is absent."""
    pos = F.instr(col, sep)
    return F.when(pos > 0, col.substr(pos + len(sep), F.length(col))).otherwise(col)


def ltrim_unicode(col: Column) -> Column:
    """Strip leading Unicode white space (``F.ltrim`` strips only spaces)."""
    return F.regexp_replace(col, _LEADING_WS, "")


def rtrim_unicode(col: Column) -> Column:
    """Strip trailing Unicode white space."""
    return F.regexp_replace(col, _TRAILING_WS, "")


def trim_spaces(col: Column) -> Column:
    """Strip Unicode white space from both ends."""
    return ltrim_unicode(rtrim_unicode(col))


def first_element(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def last_element(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def has_prefix_ci(col: Column, prefix: str) -> Column:
    """True where ``col`` starts with ``prefix``, ignoring case."""
    return F.lower(col).startswith(prefix.lower())


def concat_strict(*cols: Column, sep: str = "") -> Column:
    """Join columns with ``sep``; null if any input is null (unlike concat_ws)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(c)
    return F.concat(*parts)


def as_long(col: Column) -> Column:
    """Whole number from text; text that is not a number becomes null."""
    return col.try_cast("long")


def as_double(col: Column) -> Column:
    return col.try_cast("double")


DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def plain_double(col: Column) -> Column:
    """A double from plain decimal notation (no exponent); anything else becomes null."""
    return F.when(F.trim(col).rlike(DECIMAL_PATTERN), F.trim(col).try_cast("double"))


def descending_number(col: Column) -> Column:
    """A sort key that puts numbers written as text in descending order, exact at any length.

    Only plain decimal notation counts as a number (no exponent); anything
    else becomes null. Positive numbers compare by the count of whole digits,
    then digit by digit; for those the key holds the complement of each, for
    negative ones the values themselves.
    """
    text = F.trim(col)
    whole = F.regexp_extract(text, r"^[+-]?0*([0-9]*)", 1)
    part = F.regexp_extract(text, r"\.([0-9]*?)0*$", 1)
    digits = F.concat(whole, part)
    zero, negative = digits.rlike("^0*$"), text.startswith("-")
    # The closing mark sorts after every digit: of two numbers that start alike, the longer is the larger.
    complement = F.concat(F.translate(digits, "0123456789", "9876543210"), F.lit("~"))
    return F.when(text.rlike(DECIMAL_PATTERN), F.struct(
        F.when(zero, 1).when(negative, 2).otherwise(0).alias("sign"),
        F.when(zero, 0).when(negative, F.length(whole)).otherwise(-F.length(whole)).alias("size"),
        F.when(zero, "").when(negative, digits).otherwise(complement).alias("digits")))


def parse_coded_label(label: Column, marker: str = "ICD-11:", prefix: str = "ICD11_") -> Column:
    """Split ``'Name [ICD-11: A-B]'`` into a name and namespaced range ends.

    Returns ``struct<disease_name string, disease_ids array<string>>``.
    The label splits at ``marker``; the name is the first piece without
    ``[`` and trailing white space, the codes are the last piece without
    ``]`` and leading white space, split on ``-``. A label without the
    marker is its own first and last piece. Comma lists are not split.
    """
    parts = split_literal(label, marker)
    name = rtrim_unicode(replace_literal(first_element(parts), "[", ""))
    codes = split_literal(ltrim_unicode(replace_literal(last_element(parts), "]", "")), "-")
    ids = F.transform(codes, lambda c: F.concat(F.lit(prefix), c))
    return F.struct(name.alias("disease_name"), ids.alias("disease_ids"))
