"""Missing-value tokens.

Text feeds spell a missing value in many ways. A field whose whole text is one
of these tokens is treated as null; anything else, including a single space or
a padded token such as ' NA', is a value and is kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default missing-value tokens of the common CSV readers, matched exactly
# and case-sensitively: empty text, #N/A, #N/A N/A, #NA, -1.#IND, -1.#QNAN,
# -NaN, -nan, 1.#IND, 1.#QNAN, <NA>, N/A, NA, NULL, NaN, None, n/a, nan, null.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing_token(col: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the text is exactly one of the tokens; null stays null."""
    return col.isin(list(tokens))


def as_read(col: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The field as read: null when it is a missing token, else unchanged."""
    return F.when(is_missing_token(col, tokens), F.lit(None).cast("string")).otherwise(col)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_read_sql(column: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """`as_read` of a named column, sent to Spark as one SQL expression."""
    quoted = "`" + column.replace("`", "``") + "`"
    listed = ", ".join(_sql_text(t) for t in tokens)
    return F.expr(f"CASE WHEN CAST({quoted} AS STRING) IN ({listed}) THEN NULL ELSE CAST({quoted} AS STRING) END")
