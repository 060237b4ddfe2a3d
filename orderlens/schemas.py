"""Table schemas, column orders and table keys.

Raw feeds keep every value as text exactly as read from the CSV files; silver
and gold tables are typed. Columns are selected by name before every write, so a
table is always written in the order declared here.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# Header names of the landed CSV files, in file column order, paired with the
# column names used from the raw feed onwards.
ORDER_CSV_HEADER = (
    ("InvoiceNo", "invoice_no"),
    ("StockCode", "stock_code"),
    ("Quantity", "quantity"),
    ("InvoiceDate", "invoice_date"),
    ("CustomerID", "customer_id"),
    ("Country", "country"),
)
PRICE_CSV_HEADER = (
    ("StockCode", "stock_code"),
    ("ProductName", "product_name"),
    ("ProductDescription", "product_description"),
    ("Date", "price_date"),
    ("UnitPrice", "unit_price"),
)
COUNTRY_CSV_HEADER = (
    ("CountryID", "country_id"),
    ("CountryName", "country_name"),
)

CSV_HEADERS = {"order": ORDER_CSV_HEADER, "price": PRICE_CSV_HEADER, "country": COUNTRY_CSV_HEADER}

# Every feed row also says which file brought it and when that file arrived.
LANDING_FIELDS = [
    StructField("source_file", StringType(), True),
    StructField("landed_at", TimestampType(), True),
]

RAW_ORDER = StructType(_text(*(n for _, n in ORDER_CSV_HEADER)) + LANDING_FIELDS)
RAW_PRICE = StructType(_text(*(n for _, n in PRICE_CSV_HEADER)) + LANDING_FIELDS)
RAW_COUNTRY = StructType(_text(*(n for _, n in COUNTRY_CSV_HEADER)) + LANDING_FIELDS)
RAW_FEEDS = {"order": RAW_ORDER, "price": RAW_PRICE, "country": RAW_COUNTRY}

# Silver order lines: one row per (invoice_no, stock_code).
ORDER_LINE = StructType(
    [
        StructField("invoice_no", StringType(), True),
        StructField("stock_code", StringType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("customer_id", StringType(), True),
        StructField("location", StringType(), True),
        StructField("invoice_ts", TimestampType(), True),
    ]
)
ORDER_LINE_KEY = ("invoice_no", "stock_code")
# Among rows sharing a key, the kept row is the first by these, ascending, NULLs last.
ORDER_LINE_PREFERENCE = ("invoice_ts", "quantity", "customer_id", "location")

# Silver prices: one row per (stock_code, price_date).
PRICE = StructType(
    [
        StructField("stock_code", StringType(), True),
        StructField("product_name", StringType(), True),
        StructField("product_description", StringType(), True),
        StructField("unit_price", DecimalType(10, 5), True),
        StructField("price_date", DateType(), True),
    ]
)
PRICE_KEY = ("stock_code", "price_date")
PRICE_PREFERENCE = ("unit_price", "product_name", "product_description")

# Silver countries: insert-only, one row per (country_id, country_name).
COUNTRY = StructType(
    [
        StructField("country_id", IntegerType(), True),
        StructField("country_name", StringType(), True),
    ]
)
COUNTRY_KEY = ("country_id", "country_name")

# Gold sale items: one priced order line.
SALE_ITEM = StructType(
    [
        StructField("invoice_no", StringType(), True),
        StructField("stock_code", StringType(), True),
        StructField("product_name", StringType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("price", DecimalType(21, 5), True),
    ]
)
SALE_ITEM_KEY = ("invoice_no", "stock_code")

# Gold sales: one invoice total per header.
SALE = StructType(
    [
        StructField("invoice_no", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("country", StringType(), True),
        StructField("region", StringType(), True),
        StructField("invoice_ts", TimestampType(), True),
        StructField("total_price", DecimalType(31, 5), True),
    ]
)
SALE_KEY = ("invoice_no", "customer_id", "country", "region", "invoice_ts")

# Gold sale anomalies: flagged lines with the statistics they were judged by.
ANOMALY = StructType(
    [
        StructField("stock_code", StringType(), True),
        StructField("invoice_no", StringType(), True),
        StructField("product_name", StringType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("invoice_ts", TimestampType(), True),
        StructField("customer_id", StringType(), True),
        StructField("median_quantity", IntegerType(), True),
        StructField("stddev_quantity", DoubleType(), True),
        StructField("quantity_deviation", DoubleType(), True),
    ]
)

# Statistics of one line against its product's earlier quantities.
SCORE_FIELDS = StructType(
    [
        StructField("n_frame", LongType(), True),
        StructField("median_quantity", IntegerType(), True),
        StructField("stddev_quantity", DoubleType(), True),
        StructField("quantity_deviation", DoubleType(), True),
    ]
)


def columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
