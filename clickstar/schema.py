"""Fixed schemas of the clickstream: topic records, raw events, curated events, star tables."""

from pyspark.sql import types as T

# Columns of a message-topic record, as Spark's Kafka source yields them.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

OPTION_SCHEMA = T.StructType([
    T.StructField("option_label", T.StringType()),
    T.StructField("option_id", T.StringType()),
    T.StructField("value_label", T.StringType()),
    T.StructField("value_id", T.StringType()),
])

# The raw click event: 21 nullable fields, applied on read and never inferred.
RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("time_stamp", T.DoubleType()),
    T.StructField("ip", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("user_id_db", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("api_version", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("local_time", T.StringType()),
    T.StructField("show_recommendation", T.StringType()),
    T.StructField("current_url", T.StringType()),
    T.StructField("referrer_url", T.StringType()),
    T.StructField("email_address", T.StringType()),
    T.StructField("recommendation", T.BooleanType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("option", T.ArrayType(OPTION_SCHEMA)),
    T.StructField("id", T.StringType()),
])
RAW_FIELDS = [f.name for f in RAW_EVENT_SCHEMA.fields]

# Normalised event: raw fields with _id renamed and time/option replaced.
NORMALIZED_COLUMNS = (
    ["original_id"]
    + [n for n in RAW_FIELDS if n not in ("_id", "time_stamp", "option")]
    + ["event_time", "option_json"]
)

# The curated event, in its fixed order; the raw sequence id is dropped.
CURATED_COLUMNS = [
    "original_id", "event_time", "product_id", "store_id", "user_id_db", "device_id", "ip",
    "user_agent", "resolution", "api_version", "local_time", "show_recommendation",
    "current_url", "referrer_url", "email_address", "recommendation", "utm_source",
    "utm_medium", "collection", "option_json",
]

FACT_VIEW_COLUMNS = [
    "view_id", "product_id", "device_id", "date_id", "store_id", "user_id", "location_id",
    "ip_address", "api_version", "referrer_url", "time_stamp",
]

DIMENSION_COLUMNS = {
    "dim_product": ["product_id", "product_name"],
    "dim_store": ["store_id", "store_name"],
    "dim_user": ["user_id", "email_address"],
    "dim_device": ["device_id", "raw_device_id", "resolution", "user_agent", "os",
                   "device_model", "device_type"],
    "dim_date": ["full_date", "hour", "day", "month", "year", "is_weekend", "date_id"],
}

# Write order of one load: dimensions first so every fact key has a row.
STAR_TABLES = ["dim_product", "dim_store", "dim_user", "dim_device", "dim_date", "fact_view"]

DIMENSION_KEYS = {
    "dim_product": "product_id",
    "dim_store": "store_id",
    "dim_user": "user_id",
    "dim_device": "device_id",
    "dim_date": "date_id",
}
