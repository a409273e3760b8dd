"""CSV text handling for uploaded files that arrive one line per row.

Fields are split at commas outside double quotes; a quoted field loses its
quotes and a doubled quote inside it stands for one quote.  Everything runs as
JVM-side expressions so each line is parsed inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that a CSV reader treats as missing, compared exactly.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# A field after its comma: quoted, where two quotes stand for one and more text may follow, or plain, where a
# quote means itself.  No part gives back what it took, so a line is read once however long it is.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return left by CRLF files."""
    return F.regexp_replace(line, r"\r\z", "")


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner quotes."""
    inner = F.regexp_replace(F.regexp_replace(field, r'^"', ""), r'"$', "")
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Array of the line's fields as written, quotes removed."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), unquote)


def missing_to_null(text: Column) -> Column:
    """Null when the cell exactly equals a missing-value token."""
    return F.when(~text.isin(MISSING_TOKENS), text)
