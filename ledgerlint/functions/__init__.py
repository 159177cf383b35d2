"""Column expressions shared by rules, checks and reports."""

from ledgerlint.functions.parsing import (
    ASCII_SPACE,
    as_date,
    as_number,
    full_match,
    is_date_text,
    is_number_text,
)
from ledgerlint.functions.tokens import MISSING_TOKENS, as_read, is_missing_token

__all__ = [
    "ASCII_SPACE",
    "MISSING_TOKENS",
    "as_date",
    "as_number",
    "as_read",
    "full_match",
    "is_date_text",
    "is_missing_token",
    "is_number_text",
]
