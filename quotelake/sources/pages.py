"""Landed quote pages: one HTTP response body per row.

A good body is ``{"data": {"count": N, "list": [ {...}, ... ]}}`` with up to
1,000 quote items. Error bodies, a ``data`` without ``list`` and text that is
not JSON give no quotes. The list is parsed in two steps - first into raw
element texts, then each object element into its members - so that one odd
member or element does not void the rest of the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import EXCHANGE_TZ, exchange_day

# Page body: only the list matters, kept as raw element texts.
_BODY_SCHEMA = "data struct<list array<string>>"

# Quote members of a list item and the column each one fills, in line order.
ITEM_MEMBERS = [
    ("name", "name"),
    ("symbol", "code"),
    ("current", "price"),
    ("chg", "chg"),
    ("percent", "pct_chg"),
    ("current_year_percent", "ytd_pct"),
    ("volume", "volume"),
    ("amount", "amount"),
    ("turnover_rate", "turnover_rate"),
    ("pe_ttm", "pe_ttm"),
    ("dividend_yield", "dividend_yield"),
    ("market_capital", "market_cap"),
]

# Name and symbol are text; every other member is read as a JSON number, so
# null, missing, quoted or otherwise non-numeric members come out null while
# the rest of the item is kept.
_ITEM_SCHEMA = "struct<" + ", ".join(
    f"`{m}` {'string' if c in ('name', 'code') else 'double'}" for m, c in ITEM_MEMBERS) + ">"


def page_list(body: str = "body"):
    """The raw element texts of ``data.list``, or null when there is none or the body holds more than one JSON value."""
    # The parser stops after the first value; a second element shows whether other text follows.
    values = F.from_json(F.concat(F.lit("["), F.col(body), F.lit(",true]")), "array<string>")
    return F.when(F.size(values) == 2, F.from_json(F.col(body), _BODY_SCHEMA)["data"]["list"])


def has_data(body: str = "body"):
    """Whether the body is a JSON object whose member ``data`` is an object."""
    # The parser stops after the first value; the second element shows that nothing else stood in the body.
    parsed = f"try_parse_json(concat('[', {body}, ',true]'))"
    alone = F.expr(f"try_variant_get({parsed}, '$[1]', 'boolean')")
    data = F.expr(f"try_variant_get({parsed}, '$[0].data', 'variant')")
    return F.coalesce(alone & F.schema_of_variant(data).startswith("OBJECT"), F.lit(False))


def flatten_pages(pages: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """One typed quote row per object element of each page's list.

    ``crawl_no``, ``page`` and ``epoch_s`` come from the page row, ``day`` is
    the exchange date of ``epoch_s`` and ``position`` the element's index.
    Numbers keep their JSON value; null, missing or non-numeric members give
    null. A page row landed twice gives its rows twice.
    """
    elements = (pages
                .select("crawl_no", "page", "epoch_s",
                        F.posexplode(page_list()).alias("position", "element"))
                .where(F.ltrim(F.col("element")).startswith("{")))
    item = F.from_json(F.col("element"), _ITEM_SCHEMA)
    cols = [item[member].alias(column) for member, column in ITEM_MEMBERS]
    return elements.select(
        exchange_day(F.col("epoch_s"), tz).alias("day"),
        "crawl_no", "page", F.col("position").cast("int").alias("position"),
        *cols, "epoch_s")
