"""Decoding of raw accelerometer register dumps.

Each dump line holds 14 bytes: high then low byte of accel x/y/z, temperature
and gyro x/y/z.  Words are big-endian two's complement; accelerations scale by
the selected full-scale range, temperature by the sensor's formula, and gyro
counts stay raw.  A value is NULL when either of its bytes is NULL (a line cut
short at the end of a file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigscope.functions import registers as reg


def decode(dump: DataFrame, afs_sel: int = 3, keep: tuple[str, ...] = ("path", "line_no")
           ) -> DataFrame:
    """Decoded channels per dump line; the byte columns are dropped."""
    c = F.col
    return dump.select(
        *keep,
        reg.acceleration_g(c("accel_xout_h"), c("accel_xout_l"), afs_sel).alias("accel_x"),
        reg.acceleration_g(c("accel_yout_h"), c("accel_yout_l"), afs_sel).alias("accel_y"),
        reg.acceleration_g(c("accel_zout_h"), c("accel_zout_l"), afs_sel).alias("accel_z"),
        reg.temperature_c(c("temp_out_h"), c("temp_out_l")).alias("temp_c"),
        reg.signed16(c("gyro_xout_h"), c("gyro_xout_l")).cast("int").alias("gyro_x"),
        reg.signed16(c("gyro_yout_h"), c("gyro_yout_l")).cast("int").alias("gyro_y"),
        reg.signed16(c("gyro_zout_h"), c("gyro_zout_l")).cast("int").alias("gyro_z"),
    )
