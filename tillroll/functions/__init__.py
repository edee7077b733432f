"""Column expressions: parsing, money arithmetic and line tests."""

from tillroll.functions.flags import (
    has_customer,
    is_credit_note,
    is_service_code,
    is_valid_sale,
    sale_condition,
)
from tillroll.functions.money import (
    line_amount,
    mean_rounded_double,
    mean_rounded_money,
    money_sum,
    ratio_rounded,
)
from tillroll.functions.parsing import parse_invoice_ts, parse_price, parse_quantity

__all__ = [
    "has_customer",
    "is_credit_note",
    "is_service_code",
    "is_valid_sale",
    "line_amount",
    "mean_rounded_double",
    "mean_rounded_money",
    "money_sum",
    "parse_invoice_ts",
    "parse_price",
    "parse_quantity",
    "ratio_rounded",
    "sale_condition",
]
