"""Phone number cleaning for callback requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number posted when a request holds fewer than ten digits.
PLACEHOLDER_NUMBER = "9999999999"
MIN_DIGITS = 10


def phone_digits(c: Column | str) -> Column:
    """Every Unicode decimal digit (category Nd) of the input, in order."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"[^\p{Nd}]", "")


def phone_valid(c: Column | str) -> Column:
    """True when the input holds at least ten decimal digits."""
    return F.coalesce(F.length(phone_digits(c)) >= MIN_DIGITS, F.lit(False))


def clean_phone(c: Column | str) -> Column:
    """Digits kept; fewer than ten (or null input) gives the placeholder."""
    return F.when(phone_valid(c), phone_digits(c)).otherwise(F.lit(PLACEHOLDER_NUMBER))
