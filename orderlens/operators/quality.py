"""Feed-quality and dimension reports: what was landed, what could not be used, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions import (
    country_id_of,
    parse_int,
    parse_invoice_ts,
    parse_price_date,
    parse_quantity,
    parse_unit_price,
    pct,
    region_id_of,
    region_name,
    window_end_after,
)
from orderlens.operators import silver

ORDER_REASONS = ("bad_quantity", "bad_time", "bad_location", "missing_customer")
PRICE_REASONS = ("missing_product", "bad_date", "bad_price")


def order_line_reason(raw: DataFrame) -> DataFrame:
    """Raw order rows with ``reason``, the first failed check, or NULL when usable."""
    q = F.col("_q")
    reason = (
        F.when(q.isNull() | (q <= 0), F.lit("bad_quantity"))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
        .when(country_id_of("country").isNull(), F.lit("bad_location"))
        .when(F.col("customer_id").isNull(), F.lit("missing_customer"))
    )
    return (
        raw.withColumns({"_q": parse_quantity("quantity"), "_ts": parse_invoice_ts("invoice_date")})
        .withColumn("reason", reason)
        .drop("_q", "_ts")
    )


def quarantine_order_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their reason)."""
    checked = order_line_reason(raw)
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    return clean, checked.where(F.col("reason").isNotNull())


def price_row_reason(raw: DataFrame) -> DataFrame:
    price = parse_unit_price("unit_price")
    reason = (
        F.when(F.col("stock_code").isNull(), F.lit("missing_product"))
        .when(parse_price_date("price_date").isNull(), F.lit("bad_date"))
        .when(price.isNull() | (price < 0), F.lit("bad_price"))
    )
    return raw.withColumn("reason", reason)


def quarantine_price_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    checked = price_row_reason(raw)
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    return clean, checked.where(F.col("reason").isNotNull())


def landing_file_stats(raw: DataFrame) -> DataFrame:
    """Per landed order file (a file landed twice gives two rows): rows, unreadable values, time range."""
    typed = raw.select(
        "source_file",
        "landed_at",
        parse_quantity("quantity").alias("quantity"),
        parse_invoice_ts("invoice_date").alias("invoice_ts"),
    )
    return typed.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("quantity").isNull()).alias("n_bad_quantity"),
        F.count_if(F.col("invoice_ts").isNull()).alias("n_bad_time"),
        F.min("invoice_ts").alias("min_invoice_ts"),
        F.max("invoice_ts").alias("max_invoice_ts"),
    )


def late_line_report(raw: DataFrame) -> DataFrame:
    """Per invoice day: lines whose file landed after the four-hour run that should have loaded them."""
    typed = raw.select("landed_at", parse_invoice_ts("invoice_date").alias("invoice_ts")).where(
        F.col("invoice_ts").isNotNull()
    )
    late = F.col("landed_at") > window_end_after("invoice_ts")
    per_day = typed.groupBy(F.to_date("invoice_ts").alias("invoice_date")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(late).alias("n_late")
    )
    return per_day.withColumn("pct", pct("n_late", "n_lines"))


def redelivered_files(orders: DataFrame, prices: DataFrame, countries: DataFrame) -> DataFrame:
    """Files landed at two or more distinct times, per feed."""
    landings = (
        orders.select(F.lit("order").alias("feed"), "source_file", "landed_at")
        .unionByName(prices.select(F.lit("price").alias("feed"), "source_file", "landed_at"))
        .unionByName(countries.select(F.lit("country").alias("feed"), "source_file", "landed_at"))
    )
    per_file = landings.groupBy("feed", "source_file").agg(
        F.count_distinct("landed_at").alias("n_landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return per_file.where(F.col("n_landings") >= 2)


def conflicting_order_keys(raw: DataFrame) -> DataFrame:
    """Keys whose typed rows disagree, with the quantity of the row the load keeps."""
    typed = silver.type_order_lines(raw)
    values = F.struct("quantity", "customer_id", "location", "invoice_ts")
    kept = F.min(
        F.struct(
            *[x for c in schemas.ORDER_LINE_PREFERENCE for x in (F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c))]
        )
    )
    per_key = typed.groupBy(*schemas.ORDER_LINE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(values).alias("n_variants"),
        kept.alias("_kept"),
    )
    return per_key.where(F.col("n_variants") >= 2).select(
        *schemas.ORDER_LINE_KEY, "n_rows", "n_variants", F.col("_kept.quantity").alias("kept_quantity")
    )


def conflicting_price_rows(raw: DataFrame) -> DataFrame:
    """Product-days whose typed prices disagree (NULL counts as a value), with the kept price."""
    typed = silver.type_prices(raw)
    per_key = typed.groupBy(*schemas.PRICE_KEY).agg(
        (F.count_distinct("unit_price") + F.max(F.col("unit_price").isNull().cast("int"))).alias("n_prices"),
        F.min("unit_price").alias("kept_price"),
    )
    return per_key.where(F.col("n_prices") >= 2).select(
        *schemas.PRICE_KEY, F.col("n_prices").cast("bigint"), "kept_price"
    )


def location_decode(locations: DataFrame) -> DataFrame:
    """Each distinct raw location decoded, with how many rows carry it."""
    per_text = locations.groupBy("location").agg(F.count(F.lit(1)).alias("n_lines"))
    return per_text.select(
        "location",
        country_id_of("location").alias("country_id"),
        region_id_of("location").alias("region_id"),
        region_name(region_id_of("location")).alias("region"),
        "n_lines",
    )


def country_renames(countries: DataFrame) -> DataFrame:
    """Ids stored under two or more names, with the name joined to order lines."""
    named = countries.where(F.col("country_name").isNotNull())
    per_id = named.groupBy("country_id").agg(F.array_sort(F.collect_set("country_name")).alias("names"))
    return per_id.where(F.size("names") >= 2).select(
        "country_id",
        F.size("names").alias("n_names"),
        "names",
        F.element_at("names", 1).alias("chosen_name"),
    )


def unknown_country_exposure(parked: DataFrame) -> DataFrame:
    placed = parked.withColumn("country_id", country_id_of("location"))
    return placed.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )


def country_arrivals(raw_countries: DataFrame) -> DataFrame:
    """When each country id first arrived in a readable row."""
    typed = raw_countries.select(parse_int("country_id").alias("country_id"), "landed_at")
    return typed.where(F.col("country_id").isNotNull()).groupBy("country_id").agg(
        F.min("landed_at").alias("arrived_at")
    )


def country_release_backlog(lines: DataFrame, arrivals: DataFrame, since) -> DataFrame:
    """For countries arriving at or after ``since``: merged lines naming them that waited."""
    recent = arrivals.where(F.col("arrived_at") >= since)
    placed = lines.select(country_id_of("location").alias("country_id"), "invoice_ts")
    waiting = placed.join(recent, "country_id").where(
        F.col("invoice_ts").isNull() | (F.col("invoice_ts") < F.col("arrived_at"))
    )
    counts = waiting.groupBy("country_id").agg(F.count(F.lit(1)).alias("n_waiting_lines"))
    return recent.join(counts, "country_id", "left").select(
        "country_id", "arrived_at", F.coalesce("n_waiting_lines", F.lit(0)).cast("bigint").alias("n_waiting_lines")
    )


def price_gaps(prices: DataFrame) -> DataFrame:
    """Days with no price row strictly between a product's first and last priced day."""
    dated = prices.where(F.col("price_date").isNotNull()).select("stock_code", "price_date")
    spans = dated.groupBy("stock_code").agg(F.min("price_date").alias("_first"), F.max("price_date").alias("_last"))
    first, last = F.date_add("_first", 1), F.date_sub("_last", 1)
    days = spans.select(
        "stock_code", F.explode(F.when(first <= last, F.sequence(first, last))).alias("missing_date")
    )
    return days.join(
        dated.withColumnRenamed("price_date", "missing_date"), ["stock_code", "missing_date"], "left_anti"
    )


def latest_earlier_price(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Each line with the price row of its product on the latest day strictly before its invoice day.

    Prices and the days on which lines need one are merged to one row per product
    and day, and each day takes over the last price before it. Only these days are
    sorted, however many lines a product has; lines then look up their own day.
    ``lines`` are read twice.
    """
    day = F.to_date("invoice_ts")
    known = prices.where(F.col("price_date").isNotNull() & F.col("unit_price").isNotNull())
    priced = known.select("stock_code", F.col("price_date").alias("_day"), F.struct("price_date", "unit_price").alias("_price"))
    asked = lines.select("stock_code", day.alias("_day")).distinct()
    days = priced.unionByName(asked, allowMissingColumns=True).groupBy("stock_code", "_day").agg(F.max("_price").alias("_price"))
    before = Window.partitionBy("stock_code").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    last = days.select(
        F.col("stock_code").alias("_code"), "_day", F.last("_price", ignorenulls=True).over(before).alias("_last")
    ).where("_last IS NOT NULL")
    return lines.join(last, (F.col("stock_code") == F.col("_code")) & (day == F.col("_day")), "left").select(
        *lines.columns,
        F.col("_last.price_date").alias("last_price_date"),
        F.col("_last.unit_price").alias("last_unit_price"),
    )


# Age buckets of parked lines, in days waited: upper bounds and labels, in order.
QUEUE_AGE_BUCKETS = ((1, "under 1 day"), (3, "1-3 days"), (7, "3-7 days"))
QUEUE_AGE_OLDEST = "7 days or more"


def queue_age_report(parked: DataFrame, as_of) -> DataFrame:
    """Parked lines per country id named and age bucket at ``as_of`` (a timestamp Column);
    lines without a readable time form their own bucket."""
    waited = (F.unix_seconds(as_of) - F.unix_seconds("invoice_ts")) / 86400.0
    bucket = F.when(F.col("invoice_ts").isNull(), F.lit("unknown"))
    for upper, label in QUEUE_AGE_BUCKETS:
        bucket = bucket.when(waited < upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(QUEUE_AGE_OLDEST))
    placed = parked.withColumns({"country_id": country_id_of("location"), "age_bucket": bucket})
    return placed.groupBy("country_id", "age_bucket").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.min("invoice_ts").alias("oldest_ts"),
    )
