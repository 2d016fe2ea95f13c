"""Text normalization and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
)

from tillhouse.model import MAX_PHONE_LENGTH


def clean_phone(phone: Column | str) -> Column:
    """Normalize a phone number to Unicode decimal digits and plus signs, truncated to fit the users table."""
    return substring(regexp_replace(phone, r"[^\p{Nd}+]", ""), 1, MAX_PHONE_LENGTH)


def words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words. Each Han character or symbol, such as an emoji, is one token."""
    pattern = r"[\p{IsHan}\p{So}]|[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"
    return array_distinct(regexp_extract_all(lower(text), lit(pattern), 0))
