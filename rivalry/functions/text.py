"""String expressions for team names and CSV headers.

Spark's ``trim`` removes only the space character, so names padded with tabs or
other Unicode white space are handled with Java regexes in Unicode mode
(``(?U)``), where ``\\s`` is the Unicode White_Space property.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_EDGE_WS = r"(?U)^\s+|\s+$"
_NON_WS = r"(?U)\S"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(c, _EDGE_WS, "")


def is_blank(c: Column) -> Column:
    """True when the value is null, empty or only white space."""
    return c.isNull() | ~c.rlike(_NON_WS)


def normalize_header(c: Column) -> Column:
    """Header key: trimmed, lower-cased, spaces and hyphens turned into underscores."""
    return F.translate(F.lower(strip_ws(c)), " -", "__")


def _fold_udf():
    # Built in a closure so the function ships to Python workers by value and
    # executors need nothing installed beyond pandas.
    def fold(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(name):
            if name is None:
                return None
            return unicodedata.normalize("NFC", name).strip().casefold()

        return names.map(one)

    return pandas_udf(fold, T.StringType())


fold_name = _fold_udf()
fold_name.__doc__ = """Spelling-insensitive key: Unicode NFC, trimmed, then Unicode case-folded.

Spark has no Unicode normalisation or full case folding, so this small
Arrow-batched helper runs per partition over distinct names only.
"""
