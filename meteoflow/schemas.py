"""Schemas of the feed's tables and messages, declared rather than inferred."""

from pyspark.sql import types as T

# The stored readings table: id, then the four message fields. Kelvin temperatures.
READINGS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("CityName", T.StringType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Humidity", T.IntegerType()),
    T.StructField("CreationTime", T.TimestampNTZType()),
])

READING_FIELDS = ["CityName", "Temperature", "Humidity", "CreationTime"]
READING_COLUMNS = ["id"] + READING_FIELDS

# A topic as a Kafka-style source returns it.
TOPIC = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# One landed HTTP call to the weather API.
API_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

# The configured city keys the producer polls.
CITY_KEYS = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

# Lines of the producers' and consumers' log files.
LOG_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The shared events table, used to build a stand-in readings view.
EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

BY_NAME = {
    "weather_data": READINGS,
    "topic_records": TOPIC,
    "api_responses": API_RESPONSES,
    "city_keys": CITY_KEYS,
    "log_lines": LOG_LINES,
    "events": EVENTS,
}
