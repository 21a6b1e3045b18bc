"""Column names and schemas of the review data model."""

from pyspark.sql import types as T

REVIEW_COLUMNS = ("product_id", "user_id", "rating", "ts")

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("arrived", T.TimestampType()),
    ]
)
