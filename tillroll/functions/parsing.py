"""Column expressions that type the landed text of an invoice line.

All parsing stays inside Spark's built-in expressions (regular expressions,
``try_cast`` and ``try_make_timestamp_ntz``), so it runs in whole-stage code
generation and never raises on dirty text: anything that does not parse
becomes NULL. Times are built from their parts as ``TIMESTAMP_NTZ``, so the
session time zone never shifts a wall-clock value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import PRICE_TYPE, QUANTITY_TYPE

# An optionally signed whole number, outer spaces allowed.
_QUANTITY_RE = r"^ *[+-]?[0-9]+ *\z"
# An optionally signed decimal with at most four places, outer spaces allowed.
_PRICE_RE = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]{0,4})?|\.[0-9]{1,4}) *\z"
# The two invoice-date layouts of the exports: yyyy-MM-dd HH:mm:ss and M/d/yyyy H:mm.
_ISO_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_US_TS_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quantity(text: Column | str) -> Column:
    """Whole units from text such as ``12``, `` 12 `` or ``-3``; NULL otherwise."""
    c = _col(text)
    return F.when(c.rlike(_QUANTITY_RE), F.trim(c).try_cast(QUANTITY_TYPE))


def parse_price(text: Column | str) -> Column:
    """Unit price as DECIMAL(14,4) from text with at most four places; NULL otherwise."""
    c = _col(text)
    return F.when(c.rlike(_PRICE_RE), F.trim(c).try_cast(PRICE_TYPE))


def parse_invoice_ts(text: Column | str) -> Column:
    """Invoice time as TIMESTAMP_NTZ from either export layout.

    Impossible dates such as 30 February, or text in any other layout, give
    NULL. Text in the ISO layout is cast directly (a zone-free cast); the
    M/d/yyyy layout is split once on its separators and built from its parts.
    """
    c = _col(text)
    parts = F.split(c, "[/ :]")

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).try_cast("int")

    us = F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0))
    return F.when(c.rlike(_ISO_TS_RE), c.try_cast("timestamp_ntz")).when(c.rlike(_US_TS_RE), us)
