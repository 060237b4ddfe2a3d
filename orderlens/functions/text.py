"""Text helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.util import col

# Characters that must be escaped in HTML text and attribute values, with their
# entities; "&" comes first so later entities are not escaped twice.
HTML_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"))


def html_escape(c: Column | str) -> Column:
    out = col(c).cast("string")
    for raw, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def file_stamp_date(path: Column | str) -> Column:
    """The ``yyyyMMdd`` date in a landed file name ``<feed>_yyyyMMdd_HHmmss.csv``."""
    stamp = F.regexp_extract(col(path), r"_(\d{8})_\d{6}\.[A-Za-z]+$", 1)
    return F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("yyyyMMdd")).cast("date")
