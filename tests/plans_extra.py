"""Jobs outside the archive module that have reference SQL."""

from rigscope.plans import archive, live, recordings

EXTRA_JOBS = {
    "reading_gaps": recordings.reading_gaps,
    "sampling_rate": recordings.sampling_rate,
    "slice_series": recordings.slice_series,
    "phase_portrait": recordings.phase_portrait,
    "segment_cycles": recordings.segment_cycles,
    "unrolled_portrait": recordings.unrolled_portrait,
    "decode_register_dumps": recordings.decode_register_dumps,
    "register_traces": recordings.register_traces,
    "late_record_report": live.late_record_report,
    "dedupe_stream_records": live.dedupe_stream_records,
    "live_segment_readings": live.live_segment_readings,
    "archive_raw_readings": recordings.archive_raw_readings,
    "publish_raw_readings": recordings.publish_raw_readings,
    "windowed_cycles": live.windowed_cycles,
    "live_slow_cycle_alarms": live.live_slow_cycle_alarms,
    "live_cycle_durations": live.live_cycle_durations,
    "stream_to_archive": live.stream_to_archive,
    "format_samples": archive.format_samples,
    "rewrite_archive_batch": archive.rewrite_archive_batch,
    "log_file_quality": archive.log_file_quality,
    "path_conf_mismatch": archive.path_conf_mismatch,
    "duration_histogram": archive.duration_histogram,
    "x_histogram": archive.x_histogram,
    "conf_duration_histograms": archive.conf_duration_histograms,
    "spectrogram": recordings.spectrogram,
    "run_spectrogram": archive.run_spectrogram,
    "dominant_frequency": recordings.dominant_frequency,
    "cycle_periods": archive.cycle_periods,
    "live_sampling_rate": live.live_sampling_rate,
    "threshold_backtest": archive.threshold_backtest,
    "drive_response": archive.drive_response,
    "conf_cycle_shape": archive.conf_cycle_shape,
    "publish_live_alarms": live.publish_live_alarms,
    "live_publish_readings": live.live_publish_readings,
    "live_rig_outages": live.live_rig_outages,
    "slow_cycle_causes": archive.slow_cycle_causes,
    "cycle_shape_alarms": archive.cycle_shape_alarms,
    "order_tracking": recordings.order_tracking,
}
