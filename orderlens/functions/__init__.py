"""Column expressions: typing, location decoding, run windows and text."""

from orderlens.functions.geography import (
    REGION_NAMES,
    country_id_of,
    region_id_of,
    region_name,
    region_of,
)
from orderlens.functions.parsing import (
    line_amount,
    parse_int,
    parse_invoice_ts,
    parse_price_date,
    parse_quantity,
    parse_unit_price,
)
from orderlens.functions.text import file_stamp_date, html_escape
from orderlens.functions.util import pct

__all__ = [
    "REGION_NAMES",
    "country_id_of",
    "file_stamp_date",
    "html_escape",
    "line_amount",
    "parse_int",
    "parse_invoice_ts",
    "parse_price_date",
    "parse_quantity",
    "parse_unit_price",
    "pct",
    "region_id_of",
    "region_name",
    "region_of",
]
