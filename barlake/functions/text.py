"""Parsers for vendor text. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix the vendor appends to an exchange symbol to form its ticker.
TICKER_SUFFIX = ".NS"

_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_PLAIN_INTEGER = r"\A-?[0-9]+\z"
_LEADING_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def symbol_to_ticker(symbol: Column) -> Column:
    return F.concat(symbol, F.lit(TICKER_SUFFIX))


def ticker_to_symbol(ticker: Column) -> Column:
    """Strip ``TICKER_SUFFIX`` from a ticker, or return null if it does not end with that suffix."""
    return F.when(
        ticker.endswith(TICKER_SUFFIX),
        F.left(ticker, F.length(ticker) - len(TICKER_SUFFIX)),
    )


def split_non_blank_lines(text: Column) -> Column:
    """Split text into lines, stripping leading spaces and dropping blank lines."""
    return F.regexp_extract_all(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit(r"[^ \n][^\n]*"), 0
    )


def parse_header(header: Column) -> Column:
    """Parse a CSV header into snake_case column names, renaming ``date`` to ``trade_date``."""
    trimmed = F.regexp_replace(F.trim(header), "(?<! ) *, *|, *", ",")
    snake_case = F.replace(F.lower(trimmed), F.lit(" "), F.lit("_"))
    return F.split(
        F.regexp_replace(snake_case, "(?<![^,])date(?![^,])", "trade_date"), ","
    )


def parse_comma_list(text: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty entries."""
    entries = F.transform(
        F.split(text, ","), lambda entry: F.btrim(entry, F.lit(" \t\r\n"))
    )
    return F.array_distinct(F.array_remove(entries, ""))


def parse_price(value: Column) -> Column:
    """Parse a plain decimal as a double. Exponents, a leading ``+`` and strings such as ``NaN`` yield null."""
    return F.when(value.rlike(_PLAIN_DECIMAL), value.try_cast("double"))


def parse_volume(value: Column) -> Column:
    """Parse a plain integer as a bigint. Values that overflow 64 bits yield null."""
    return F.when(value.rlike(_PLAIN_INTEGER), value.try_cast("bigint"))


def parse_date(value: Column) -> Column:
    """Parse the leading ISO date of a value, ignoring any time component."""
    return F.regexp_extract(value, _LEADING_DATE, 0).try_cast("date")
