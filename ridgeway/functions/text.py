"""String helpers for normalizing names, parsing numbers and formatting routes."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridgeway.functions.sql import literal

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Display strings for human-readable routes.
ROUTE_SEPARATOR = " → "
UNKNOWN_NAME = "?"
NO_ROUTE = "No valid path found."

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes only plain spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def title_case(text: str) -> Column:
    """Convert to title case, starting a word after any uncased character; Spark's `initcap` splits only on spaces."""

    @F.pandas_udf("string")
    def title(names: pd.Series) -> pd.Series:
        return names.str.title()

    return title(F.expr(text))


def is_integer(text: str) -> str:
    return f"({text} RLIKE {literal(_INTEGER_PATTERN)})"


def parse_decimal(text: str) -> str:
    """Parse a decimal with optional sign and exponent, returning null if invalid and infinity on overflow.

    A plain cast would also accept `NaN`, `Infinity` or `1f`.
    """
    return f"double(IF({text} RLIKE {literal(_DECIMAL_PATTERN)}, {text}, NULL))"


def route_text(path: str) -> str:
    """Join an array of names into a single route string. A null array produces null."""
    return f"array_join({path}, {literal(ROUTE_SEPARATOR)}, {literal(UNKNOWN_NAME)})"
