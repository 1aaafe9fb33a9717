"""Column expressions for raw ledger export lines: fields, integers and UTC months."""

from ledgerscope.functions.fields import FIELDS, field, n_fields, payload_length, split_fields, with_fields
from ledgerscope.functions.integers import (
    INTEGER_PATTERN,
    integer_text,
    is_integer,
    parse_decimal38,
    parse_long,
)
from ledgerscope.functions.months import (
    in_epoch_range,
    month_key,
    month_label,
    month_of,
    short_month_key,
    utc_date,
)

__all__ = [
    "FIELDS",
    "INTEGER_PATTERN",
    "field",
    "in_epoch_range",
    "integer_text",
    "is_integer",
    "month_key",
    "month_label",
    "month_of",
    "n_fields",
    "parse_decimal38",
    "parse_long",
    "payload_length",
    "short_month_key",
    "split_fields",
    "utc_date",
    "with_fields",
]
