"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables, on the small scale factors and on the table
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from rigscope.plans import archive, reference_sql

from compare import duck, same_rows
from conftest import data_root

JOBS = {
    "parse_samples": archive.parse_samples,
    "clean_logs": archive.clean_logs,
    "count_lines": archive.count_lines,
    "key_ranges": archive.key_ranges,
    "count_by_run": archive.count_by_run,
    "count_by_conf": archive.count_by_conf,
    "count_by_name": archive.count_by_name,
    "cycle_durations": archive.cycle_durations,
    "durations_by_run": archive.durations_by_run,
    "run_cycle_durations": archive.run_cycle_durations,
    "longest_cycles": archive.longest_cycles,
    "smallest_run": archive.smallest_run,
    "duration_summary": archive.duration_summary,
    "duration_tail_quantiles": archive.duration_tail_quantiles,
    "archive_to_baseline": archive.archive_to_baseline,
    "batch_slow_cycle_alarms": archive.batch_slow_cycle_alarms,
    "conf_alarm_rates": archive.conf_alarm_rates,
    "baseline_drift": archive.baseline_drift,
    "update_thresholds": archive.update_thresholds,
    "run_duration_profile": archive.run_duration_profile,
    "cycle_key_collisions": archive.cycle_key_collisions,
    "cycle_drive_setpoints": archive.cycle_drive_setpoints,
    "list_log_files": archive.list_log_files,
    "dedupe_archive_listing": archive.dedupe_archive_listing,
    "quarantine_invalid_lines": archive.quarantine_invalid_lines,
    "archive_to_parquet": archive.archive_to_parquet,
    "rebase_runs": archive.rebase_runs,
}

# The table folders to compare on; set RIGSCOPE_TEST_FOLDERS=sf0.001,odd,sf0.01
# to add the larger scale.
FOLDERS = tuple(os.environ.get("RIGSCOPE_TEST_FOLDERS", "sf0.001,odd").split(","))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_reference_sql(spark, folder, name):
    path = os.path.join(data_root(), folder)
    fn = JOBS.get(name)
    if fn is None:
        from plans_extra import EXTRA_JOBS
        fn = EXTRA_JOBS[name]
    got = fn(spark, path).collect()
    want = duck(path).execute(reference_sql.QUERIES[name]).fetchall()
    ok, why = same_rows(got, want)
    assert ok, f"{name} on {folder}: {why}"
