"""Text cleanup and small formatting expressions, all built-in Column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space to trim around names: Unicode separators, no-break and ideographic spaces.
_EDGE_SPACE = r"^[\s\p{Z}\x{00A0}\x{3000}\x{FEFF}]+|[\s\p{Z}\x{00A0}\x{3000}\x{FEFF}]+$"

# Listing-service market codes by market name.  The exchange names are those of
# the listing service; main/growth/venture are the tiers used in our company table.
MARKET_CODES = {
    "kospi": "stockMkt",
    "kosdaq": "kosdaqMkt",
    "konex": "konexMkt",
    "main": "stockMkt",
    "growth": "kosdaqMkt",
    "venture": "konexMkt",
}
# Listing-service search type meaning "currently listed companies only".
LISTED_ONLY_SEARCH_TYPE = 13


def trim_unicode(s: Column) -> Column:
    """Trim surrounding white space, including no-break and ideographic spaces."""
    return F.regexp_replace(s, _EDGE_SPACE, "")


def pad_code(s: Column, width: int = 6) -> Column:
    """Left-pad a digit string with zeros to ``width``; longer codes are kept whole."""
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def parse_amount(s: Column) -> Column:
    """Remove commas and spaces and read the rest as a 64-bit integer (null if not digits)."""
    digits = F.regexp_replace(s, "[, ]", "")
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("long"))


def request_url(base: Column, key: Column, params: Column) -> Column:
    """``base + key + '&' + params`` with every trailing ``&`` removed."""
    return F.regexp_replace(F.concat(base, key, F.lit("&"), F.coalesce(params, F.lit(""))), "&+$", "")


def query_param(url: Column, name: str) -> Column:
    """Value of query parameter ``name`` as written, or null when absent."""
    pattern = rf"[?&]{name}=([^&#]*)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def date_stamp(d: Column) -> Column:
    """``yyMMdd`` run stamp of a date or timestamp."""
    return F.date_format(d, "yyMMdd")


def listing_query(market: Column, delisted: Column) -> Column:
    """URL-encoded listing-service query for a market name.

    ``method=download``, then ``marketType`` when the market name is known, then
    ``searchType=13`` (listed companies only) unless delisted companies are wanted.
    """
    codes = F.create_map(*[x for k, v in MARKET_CODES.items() for x in (F.lit(k), F.lit(v))])
    code = F.try_element_at(codes, F.lower(F.trim(market)))
    parts = F.array_compact(
        F.array(
            F.lit("method=download"),
            F.when(code.isNotNull(), F.concat(F.lit("marketType="), F.url_encode(code))),
            F.when(~delisted, F.lit(f"searchType={LISTED_ONLY_SEARCH_TYPE}")),
        )
    )
    return F.array_join(parts, "&")


def call_argument(s: Column, function: str, n: int) -> Column:
    """The ``n``-th (0-based) quoted argument of a ``function(...)`` call inside ``s``.

    For example the document id in ``openPdfDownload('123', '456')`` is argument 1.
    """
    args = F.regexp_extract(s, rf"{function}\(([^)]*)\)", 1)
    parts = F.split(args, ",")
    return F.when(F.size(parts) > n, F.regexp_replace(F.trim(parts[n]), "^['\"]|['\"]$", ""))
