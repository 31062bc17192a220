"""Text expressions with the semantics business reports expect.

All of these are built-in Spark column expressions (JVM side, inside
whole-stage code generation); none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters/digits, or a run of anything else.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_LONG = 1 << 30


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case each letter at the start or after a non-letter-non-digit,
    lower-case the rest: ``ana-maría o'neil`` gives ``Ana-María O'Neil``.

    Spark's ``initcap`` only breaks at spaces, so the text is split into
    word and gap runs, each run is capitalized, and the runs are rejoined.
    """
    tokens = F.regexp_extract_all(col_(c), F.lit(_WORD_OR_GAP), 0)
    capitalized = F.transform(
        tokens,
        lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, _LONG))),
    )
    return F.array_join(capitalized, "")


def join_words(*parts: Column | str, sep: str = " ") -> Column:
    """Concatenate with ``sep`` between parts, a NULL part counting as empty.

    ``join_words('Ana', NULL, 'Paz')`` is ``'Ana  Paz'``: the separators stay,
    as with string concatenation where NULL is the empty string.
    """
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(F.coalesce(col_(part), F.lit("")))
    return F.concat(*pieces)


def empty_as_null(c: Column | str) -> Column:
    """The empty string is treated as missing."""
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def after_first(c: Column | str, marker: str) -> Column:
    """Text after the first ``marker``; the whole text when there is none;
    NULL when nothing follows the marker."""
    c = col_(c)
    return empty_as_null(F.substring(c, F.instr(c, marker) + 1, _LONG))
