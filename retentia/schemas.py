"""Schemas of the stored tables and of delivered rows."""

from pyspark.sql import types as T

RAW_ACTION_COLUMNS = (
    "source_file",
    "line_no",
    "account_id",
    "event_time",
    "event_type",
    "product_id",
    "additional_data",
)
# Columns a delivered event file must carry.
REQUIRED_ACTION_COLUMNS = ("account_id", "event_time", "event_type")
OPTIONAL_ACTION_COLUMNS = ("product_id", "additional_data")

RAW_ACTIONS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("additional_data", T.StringType()),
    ]
)

ACTION_TYPES = T.StructType(
    [T.StructField("event_type_id", T.LongType()), T.StructField("event_type_name", T.StringType())]
)

ACTION_LOG = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("additional_data", T.StringType()),
    ]
)

METRIC_NAMES = T.StructType(
    [T.StructField("metric_name_id", T.LongType()), T.StructField("metric_name", T.StringType())]
)

METRIC_VALUES = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("metric_time", T.TimestampNTZType()),
        T.StructField("metric_name_id", T.LongType()),
        T.StructField("metric_value", T.DoubleType()),
    ]
)

NAMED_EVENT_COLUMNS = ("account_id", "event_time", "event_type_name", "product_id", "additional_data")
NAMED_METRIC_COLUMNS = ("account_id", "metric_time", "metric_name", "metric_value")
EVENT_KEY = ("account_id", "event_time", "event_type_name")
METRIC_KEY = ("account_id", "metric_time", "metric_name")
DATASET_KEY_COLUMNS = ("account_id", "last_metric_time")
