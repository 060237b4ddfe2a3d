"""Decoding the compound order location ``<country id>-<region id>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.util import col

# Region names for region ids "1" to "6", in that order; any other text is Unknown.
REGION_NAMES = ("North", "South", "East", "West", "Center", "Islands")
UNKNOWN_REGION = "Unknown"


def country_id_of(location: Column | str) -> Column:
    """The part before the first ``-`` as an integer (blanks and leading zeros
    ignored); NULL when missing or not a number."""
    return F.trim(F.substring_index(col(location), "-", 1)).try_cast("int")


def region_id_of(location: Column | str) -> Column:
    """The second ``-`` separated part as text; NULL when there is none."""
    return F.get(F.split(col(location), "-"), 1)


def region_name(region_id: Column | str) -> Column:
    """North ... Islands for the exact text ``1``-``6``; anything else is Unknown."""
    rid = col(region_id)
    cases = F.when(rid == "1", REGION_NAMES[0])
    for number, name in enumerate(REGION_NAMES[1:], start=2):
        cases = cases.when(rid == str(number), name)
    return cases.otherwise(UNKNOWN_REGION)


def region_of(location: Column | str) -> Column:
    return region_name(region_id_of(location))
