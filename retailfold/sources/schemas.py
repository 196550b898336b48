"""Declared schemas of the raw retail tables.

Every job reads its inputs with these schemas, so a file whose columns cannot be
read as the declared types fails at the scan instead of producing silently
re-typed values downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("subtotal", T.DecimalType(12, 2), True),
        T.StructField("tax", T.DecimalType(5, 2), True),
        T.StructField("total", T.DecimalType(18, 4), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("title", T.StringType(), True),
        T.StructField("rating", T.DoubleType(), True),
    ]
)

PEOPLE = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)

QUALIFICATION_SHEET = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("qualification_id_1", T.IntegerType(), True),
        T.StructField("qualification_id_2", T.IntegerType(), True),
        T.StructField("qualification_id_3", T.IntegerType(), True),
    ]
)

PARTNER_MEMBERS = T.StructType(
    [
        T.StructField("membership_id", T.LongType(), False),
        T.StructField("member_code", T.StringType(), True),
        T.StructField("partner", T.StringType(), False),
        T.StructField("joined_on", T.DateType(), True),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("props", T.StringType(), True),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "purchases": PURCHASES,
    "products": PRODUCTS,
    "people": PEOPLE,
    "qualification_sheet": QUALIFICATION_SHEET,
    "partner_members": PARTNER_MEMBERS,
    "events": EVENTS,
}

PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]
