"""JSON and array column expressions.

Nested API payloads are stored as JSON text at the raw boundary and parsed
here with declared element schemas, so parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from quarry.functions._util import as_col


def is_json_array(c) -> Column:
    """True when the text parses as a JSON array; NULL for NULL text.

    ``from_json`` would wrap a lone object in an array, so the leading
    bracket is checked too.
    """
    col = as_col(c)
    parsed = F.from_json(col, ArrayType(StringType()), {"mode": "PERMISSIVE"})
    return F.when(col.isNotNull(),
                  F.ltrim(col).startswith("[")
                  & F.json_array_length(col).isNotNull()
                  & parsed.isNotNull())


def parse_json_array(c, element: DataType, strict: bool = True) -> Column:
    """Parse JSON array text into ARRAY<element>.

    strict: malformed text fails the job (FAILFAST); otherwise it gives NULL.
    """
    col = as_col(c)
    mode = "FAILFAST" if strict else "PERMISSIVE"
    parsed = F.from_json(col, ArrayType(element), {"mode": mode})
    if strict:
        return F.when(col.isNull(), F.lit(None)).when(
            F.ltrim(col).startswith("["), parsed).otherwise(
            F.raise_error(F.concat(F.lit("not a JSON array: "), col)))
    return F.when(is_json_array(col), parsed)


def json_object(c) -> Column:
    """The fields of a JSON object as MAP<STRING, STRING>; NULL for any other text.

    The whole text must be one object in strict JSON.  ``from_json`` alone would
    accept text after it, so the object is read as an array's first element of two.
    """
    both = F.from_json(F.concat(F.lit("["), as_col(c), F.lit(',{"end":""}]')), "array<map<string,string>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(F.size(both) == 2, both[0])


def json_int(field: Column, type_name: str = "bigint") -> Column:
    """A JSON field read as text, then cast, so 7 and "7" agree."""
    return field.cast("string").cast(type_name)


def arrays_equal_length(*cols) -> Column:
    """True when all arrays are non-NULL and have one size."""
    sizes = [F.size(as_col(c)) for c in cols]
    cond = as_col(cols[0]).isNotNull()
    for c, s in zip(cols[1:], sizes[1:]):
        cond = cond & as_col(c).isNotNull() & (s == sizes[0])
    return cond
