"""Reading Brazilian price text (``R$ 1.234,56``) with regular expressions, JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = r"R\$\s*([\d.,]++)"
CASH, PIX = r"(?i:\ba\s*vista\b)", r"(?i:\bpix\b)"


def amount_value(run: Column) -> Column:
    """The number in a run of digits, dots and commas: with exactly one comma the comma is the decimal mark and
    dots are dropped, otherwise commas are dropped; rounded half up to cents; null when unreadable."""
    commas = F.length(run) - F.length(F.regexp_replace(run, ",", ""))
    text = F.when(commas == 1, F.regexp_replace(F.regexp_replace(run, r"\.", ""), ",", "."))\
        .otherwise(F.regexp_replace(run, ",", ""))
    number = F.when(run != "", text).try_cast("decimal(38,10)")
    return F.round(number, 2).try_cast("decimal(14,2)")


def first_match(text: Column, pattern: str) -> Column:
    """The first captured amount of ``pattern`` in ``text``, read as a price; null without a match."""
    run = F.regexp_extract(F.coalesce(text, F.lit("")), f"(?U){pattern}", 1)
    return amount_value(run)


def nonzero(price: Column) -> Column:
    return F.when(price != 0, price)


def list_price(description: Column, title: Column | None = None) -> Column:
    """First amount of the description, else of the title when given; 0 counts as missing."""
    first = nonzero(first_match(description, AMOUNT))
    if title is None:
        return first
    return F.coalesce(first, nonzero(first_match(title, AMOUNT)))


def cash_price(text: Column) -> Column:
    """The first price that the cash label follows without a digit between, else the first that it precedes so."""
    return F.coalesce(first_match(text, rf"{AMOUNT}\D*?{CASH}"), first_match(text, rf"{CASH}\D*?{AMOUNT}"))


def pix_price(text: Column) -> Column:
    """The first price that the Pix label precedes without a digit between, else the first that it follows so."""
    return F.coalesce(first_match(text, rf"{PIX}\D*?{AMOUNT}"), first_match(text, rf"{AMOUNT}\D*?{PIX}"))
