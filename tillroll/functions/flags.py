"""Boolean tests on invoice lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_credit_note(invoice_no: Column | str = "invoice_no", prefix: str = "C") -> Column:
    """True when the invoice number starts with the (case-sensitive) credit-note prefix.

    A NULL invoice number is not a credit note.
    """
    return F.coalesce(_col(invoice_no).startswith(prefix), F.lit(False))


def has_customer(customer_id: Column | str = "customer_id") -> Column:
    """True when the customer account is neither NULL nor the empty string."""
    c = _col(customer_id)
    return F.coalesce(c != "", F.lit(False))


def sale_condition(
    quantity: Column | str = "quantity",
    unit_price: Column | str = "unit_price",
    customer_id: Column | str = "customer_id",
) -> Column:
    """The valid-sale test as a filter condition: NULL where an input is NULL.

    A filter drops NULL as it drops false, and in this plain form Catalyst
    infers ``customer_id IS NOT NULL`` and hands the customer tests to the
    Parquet reader. The customer test comes first: it is cheap and fails for
    about a quarter of landed lines, sparing them the parsing of the others.
    """
    return (_col(customer_id) != "") & (_col(quantity) > 0) & (_col(unit_price) > 0)


def is_valid_sale(
    quantity: Column | str = "quantity",
    unit_price: Column | str = "unit_price",
    customer_id: Column | str = "customer_id",
) -> Column:
    """A sale line: positive typed quantity and price and a known customer.

    A NULL in any of the three fails the test (never yields NULL), so the
    flag can be counted or used as a value.
    """
    return F.coalesce(sale_condition(quantity, unit_price, customer_id), F.lit(False))


def is_service_code(stock_code: Column | str = "stock_code") -> Column:
    """Service lines (postage, fees, adjustments): a code that does not start with a digit."""
    c = _col(stock_code)
    return c.isNotNull() & ~c.rlike("^[0-9]")
