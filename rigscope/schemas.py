"""Declared schemas of every table the engine reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

LOG_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

SAMPLE_COLUMNS = T.StructType([
    T.StructField("time", T.DoubleType()),
    T.StructField("cycle", T.LongType()),
    T.StructField("conf", T.LongType()),
    T.StructField("run", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

SAMPLES = T.StructType(LOG_LINES.fields[:2] + SAMPLE_COLUMNS.fields)

RAW_READINGS = T.StructType([
    T.StructField("capture", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("time", T.DoubleType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Register names of a dump line, high byte then low byte per word.
REGISTER_COLUMNS = (
    "accel_xout_h", "accel_xout_l", "accel_yout_h", "accel_yout_l",
    "accel_zout_h", "accel_zout_l", "temp_out_h", "temp_out_l",
    "gyro_xout_h", "gyro_xout_l", "gyro_yout_h", "gyro_yout_l",
    "gyro_zout_h", "gyro_zout_l",
)

REGISTER_CSV = T.StructType([T.StructField(c, T.IntegerType()) for c in REGISTER_COLUMNS])

REGISTER_DUMPS = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType())]
    + REGISTER_CSV.fields
)

CONF_NAMES = T.StructType([
    T.StructField("conf", T.LongType()),
    T.StructField("name", T.StringType()),
])

BASELINE = T.StructType([
    T.StructField("conf", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("q99", T.DoubleType()),
])

THRESHOLDS = T.StructType([
    T.StructField("conf", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("q99", T.FloatType()),
])
