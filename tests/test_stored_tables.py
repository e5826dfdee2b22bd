"""Live jobs return the same whether a table is stored as one file or as a folder of files."""

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from rigscope import schemas
from rigscope.plans import live

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def stores(spark, scratch):
    """The same records and readings, made up for the test, in one file a table and in four."""
    lines = [(i * 0.25 + 15 * (i >= 60), f"{i * 0.25:f}:{i // 5}:{i // 40}:1:{i % 7}.5,0.5,1.0") for i in range(120)]
    records = [("vibration", 0, i, START + dt.timedelta(seconds=at), b"rig01", line.encode()) for i, (at, line) in enumerate(lines)]
    readings = [("c", i, i / 100, float(np.sin(i / 3)), 0.0, 1.0) for i in range(200)]
    found = {
        "stream_records": spark.createDataFrame(records, schemas.TOPIC_RECORDS),
        "raw_readings": spark.createDataFrame(readings, schemas.RAW_READINGS),
        "thresholds": spark.createDataFrame([(0, "washers", 0.5), (1, "bolts", 2.0)], schemas.THRESHOLDS),
    }
    one, many = f"{scratch}/one-file", f"{scratch}/many-files"
    os.makedirs(one)
    for name, table in found.items():
        pq.write_table(table.toArrow(), f"{one}/{name}.parquet")
        table.repartition(4).write.parquet(f"{many}/{name}.parquet")
    return one, many


@pytest.mark.parametrize("job", [
    live.live_cycle_durations,
    live.live_publish_readings,
    live.live_rig_outages,
    live.live_sampling_rate,
    live.live_segment_readings,
    live.live_sketch_thresholds,
    live.live_threshold_refit,
    live.live_slow_cycle_alarms,
    live.parse_stream,
    live.stream_to_archive,
    live.windowed_cycles,
    live.publish_live_alarms,
], ids=lambda job: job.__name__)
def test_folder_of_files_reads_like_one_file(spark, stores, job):
    one, many = (sorted(map(str, job(spark, folder).collect())) for folder in stores)
    assert one and many == one
