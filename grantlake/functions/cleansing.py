"""Column expressions that clean registry values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The control characters that XML 1.0 forbids: all below U+0020 except tab,
# line feed and carriage return.
FORBIDDEN_CONTROLS = sorted(set(range(0x20)) - {0x09, 0x0A, 0x0D})


def _references(code_points: list[int]) -> str:
    """A pattern for decimal and hexadecimal character references, with any zero padding."""
    decimal = [f"{c:d}" for c in code_points]
    hexadecimal = sorted({form for c in code_points for form in (f"{c:x}", f"{c:X}")})
    return f"&#(?:0*(?:{'|'.join(decimal)})|[xX]0*(?:{'|'.join(hexadecimal)}));"


FORBIDDEN_RAW = "[" + "".join(f"\\x{c:02x}" for c in FORBIDDEN_CONTROLS) + "]"
FORBIDDEN_REFERENCE = _references(FORBIDDEN_CONTROLS)

# An ASCII decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Anything else ('1.000,50', 'nan', 'inf', '1_000', '1d',
# '0x10') is not a number here.
DECIMAL_NUMBER = "^[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Unicode white space at either end of a value.
OUTER_WHITESPACE = "(?U)^\\s+|\\s+$"

# The characters with the Unicode White_Space property (what ``(?U)\\s``
# matches): tab, line feed, vertical tab, form feed, carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_WHITESPACE = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

ISO_DATE_PREFIX = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def strip_forbidden_controls(text: Column) -> Column:
    """Delete forbidden control characters from (byte-transparent) text.

    Raw ones go first: a reference may only appear once they are gone.
    """
    return F.regexp_replace(F.regexp_replace(text, FORBIDDEN_RAW, ""), FORBIDDEN_REFERENCE, "")


def count_forbidden_controls(text: Column) -> Column:
    without_raw = F.regexp_replace(text, FORBIDDEN_RAW, "")
    return F.length(text) - F.length(without_raw) + F.regexp_count(without_raw, F.lit(FORBIDDEN_REFERENCE))


def clean_text(raw: Column) -> Column:
    """A field value: null when missing or empty, else trimmed of Unicode white space.

    Text that is only white space becomes ``''``.  ``btrim`` with the
    White_Space characters removes exactly what the pattern
    ``OUTER_WHITESPACE`` would, without running a regular expression on
    every value.
    """
    return F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string")).otherwise(
        F.btrim(raw, F.lit(UNICODE_WHITESPACE))
    )


def parse_amount(value: Column) -> Column:
    """An amount as a double; anything but an ASCII decimal number gives 0.0."""
    return F.when(value.rlike(DECIMAL_NUMBER), value.try_cast("double")).otherwise(F.lit(0.0)).cast("double")


def is_amount(value: Column) -> Column:
    """True when the value reads as an ASCII decimal number."""
    return F.coalesce(value.rlike(DECIMAL_NUMBER), F.lit(False))


def derive_year(date_text: Column) -> Column:
    """Integer of the first four characters when they are ASCII digits, else 0."""
    head = F.substring(date_text, 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int")).otherwise(F.lit(0)).cast("int")


def concession_date(date_text: Column) -> Column:
    """The date when the text starts with a real calendar date ``YYYY-MM-DD``, else null."""
    head = F.substring(date_text, 1, 10)
    return F.when(head.rlike(ISO_DATE_PREFIX + "$"), F.try_to_date(head, "yyyy-MM-dd"))


def normalize_region(region: Column) -> Column:
    """Region compared without case or outer spaces; null stays null."""
    return F.upper(F.trim(region))


def normalize_sector(sector: Column) -> Column:
    """Sector code trimmed and upper-cased; null or '' give null."""
    cleaned = F.upper(F.trim(sector))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)
