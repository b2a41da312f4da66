"""Column expressions shared by the operators: text, dates and numbers."""

from visitledger.functions.dates import (
    month_label,
    month_start,
    parse_loader_date,
    parse_report_date,
    utc_date,
    utc_month_label,
)
from visitledger.functions.numbers import clamp_at_zero, loader_integer, loader_number, report_number
from visitledger.functions.text import is_blank, label_null, normal_form, strip

__all__ = [
    "clamp_at_zero",
    "is_blank",
    "label_null",
    "loader_integer",
    "loader_number",
    "month_label",
    "month_start",
    "normal_form",
    "parse_loader_date",
    "parse_report_date",
    "report_number",
    "strip",
    "utc_date",
    "utc_month_label",
]
