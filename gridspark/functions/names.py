"""Normalize plant names into join keys for registry lookups.

The plant master lists units (``Peñón 1``) and the registry lists plants (``PENON``). Both sides are
uppercased and stripped of accents and unit suffixes, then matched exactly.
"""

import sys
import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit, reflect, regexp_replace, upper, when

from gridspark.functions import ColumnOrName

# Java regex flags: use Unicode digit and whitespace classes, and treat only line feed as a line terminator.
_UNICODE_MODE = "(?Ud)"
_SPACE = r"[\s\x1c-\x1f]"

# (pattern, replacement) pairs for unit suffixes, applied in order: unit number, generator number,
# numbered combined cycle.
_UNIT_SUFFIXES = (
    (rf"{_SPACE}\d+$", ""),
    (rf"{_SPACE}G\d+$", ""),
    (rf"{_SPACE}CC{_SPACE}*\d*$", " CC"),
)


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return regexp_replace(
        text, rf"{_UNICODE_MODE}\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z", ""
    )


def fold_accents(text: ColumnOrName) -> Column:
    """Apply NFKD normalization and drop combining marks: ``Ñ`` becomes ``N`` and ``Ⅱ`` becomes ``II``.

    Spark has no built-in normalization function but bundles ICU, which avoids a Python UDF in
    every join with the plant tables. Use this in projections only: ``reflect`` is not allowed in
    a join condition or inside an aggregate function.
    """
    decomposed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    return when(
        isnotnull(text),
        regexp_replace(decomposed, _build_combining_marks_pattern(), ""),
    )


def strip_unit_suffix(text: ColumnOrName) -> Column:
    """Apply each suffix rule once. ``NORTE G3 1`` becomes ``NORTE``, but ``NORTE 1 G3`` becomes ``NORTE 1``."""
    for suffix, replacement in _UNIT_SUFFIXES:
        text = regexp_replace(text, _UNICODE_MODE + suffix, replacement)
    return text


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name into a join key. Not idempotent: ``NORTE 500 1`` becomes ``NORTE 500``, then ``NORTE``."""
    return strip(strip_unit_suffix(fold_accents(upper(name))))


@cache
def _build_combining_marks_pattern() -> str:
    """Build a regex for marks with a nonzero combining class, for which Java has no built-in character class."""
    marks = filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1)))
    runs = (
        [mark for _, mark in run]
        for _, run in groupby(enumerate(marks), lambda pair: ord(pair[1]) - pair[0])
    )
    return r"(?=\P{ASCII})[" + "".join(f"{run[0]}-{run[-1]}" for run in runs) + "]"
