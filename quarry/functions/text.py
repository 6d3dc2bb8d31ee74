"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from quarry.functions._util import as_col

# Characters Python's str.strip() removes besides \s: the C0 information
# separators.  Java's Unicode \s already covers tabs, NBSP and the other
# Unicode spaces.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def clean_text(c, lower: bool = True) -> Column:
    """Trim spaces (not tabs), optionally lower-case, and turn '' into NULL."""
    col = as_col(c)
    if lower:
        col = F.lower(col)
    return F.nullif(F.trim(col), F.lit(""))


def strip_whitespace(c) -> Column:
    """Remove all surrounding whitespace: spaces, tabs and Unicode spaces."""
    return F.regexp_replace(as_col(c), _EDGE_SPACE, "")


def normalize_email(c) -> Column:
    """Strip surrounding whitespace and lower-case; NULL stays NULL."""
    return F.lower(strip_whitespace(c))


# letters whose title case is not their upper case: ligatures, digraphs, some Greek and Georgian letters
TITLE_LETTERS = {chr(i): chr(i).title() for i in range(0x20000) if chr(i).isalpha() and chr(i).title() != chr(i).upper()}


def title_case(c) -> Column:
    """Title-case each run of letters after stripping surrounding whitespace.

    Any non-letter ends a run, so ``o'NEIL`` becomes ``O'Neil`` and
    ``mary-jane`` becomes ``Mary-Jane`` (``initcap`` would only split on
    spaces).  Letters with a title case of their own get it: ``ß`` becomes ``Ss``.
    """
    parts = F.split(strip_whitespace(c), r"(?<=\P{L})(?=\p{L})")

    special = F.create_map(*[F.lit(x) for pair in TITLE_LETTERS.items() for x in pair])

    def cap(part: Column) -> Column:
        head = F.substring(part, 1, 1)
        head = F.when(head < "\x80", F.upper(head)).otherwise(F.coalesce(F.element_at(special, head), F.upper(head)))
        return F.concat(head, F.lower(F.substring(part, 2, 1 << 30)))

    return F.array_join(F.transform(parts, cap), "")


def starts_with_digit(c) -> Column:
    """True when the text starts with an ASCII digit; NULL and '' are false."""
    return F.coalesce(as_col(c).rlike("^[0-9]"), F.lit(False))
