"""Integer parsing with the rules of Python's ``int(text)``.

The export validators accept a field as an integer when it is decimal digits with
an optional sign, optional surrounding white space and single underscores
between digits. Digits may come from any script (Arabic-Indic, Devanagari, full
width and so on). Everything here is a built-in Column expression, so parsing
stays inside whole-stage code generation.

Most fields are plain ASCII digits, so each parser tests a cheap ASCII pattern
first and only falls back to the Unicode pattern for the rest.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that ``int()`` accepts around the digits: the Unicode White_Space
# set, which is Java's ``\s`` under the UNICODE_CHARACTER_CLASS flag. (The ASCII
# separators U+001C to U+001F count as space for ``str.isspace`` but not here.)
_SPACE = r"\s"

#: A Python-style integer, with the signed digits captured as group 1.
INTEGER_PATTERN = rf"(?U)^{_SPACE}*([+-]?\d+(?:_\d+)*){_SPACE}*\z"

#: Plain ASCII digits with an optional sign: the fast path.
_ASCII_INTEGER = r"^[+-]?[0-9]+\z"


def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit (Unicode category Nd) and its ASCII value.

    Built from the Unicode database rather than listed, since there are
    several hundred such characters.
    """
    src = []
    for code in range(128, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.decimal(ch, None) is not None:
            src.append(ch)
    dst = [str(unicodedata.decimal(ch)) for ch in src]
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_table()


def integer_text(s: Column) -> Column:
    """Normalise an integer field to ``[+-]?[0-9]+`` text, or null if it is not one.

    Surrounding white space and underscores are removed and digits of other
    scripts become ASCII. No range is checked here.
    """
    core = F.regexp_extract(s, INTEGER_PATTERN, 1)
    general = F.translate(F.regexp_replace(core, "_", ""), UNICODE_DIGITS, ASCII_DIGITS)
    return (
        F.when(s.rlike(_ASCII_INTEGER), s)
        .when(core != F.lit(""), general)
    )


def is_integer(s: Column) -> Column:
    """True when ``s`` is an integer under the Python rule, with no range limit."""
    return F.coalesce(integer_text(s).isNotNull(), F.lit(False))


def parse_decimal38(s: Column) -> Column:
    """The integer value of ``s`` as DECIMAL(38,0); null if not an integer or over 38 digits."""
    return integer_text(s).try_cast("decimal(38,0)")


def parse_long(s: Column) -> Column:
    """The integer value of ``s`` as BIGINT; null if not an integer or outside 64 bits."""
    return integer_text(s).try_cast("bigint")
