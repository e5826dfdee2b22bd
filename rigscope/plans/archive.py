"""Batch jobs over the log archive.

Each job takes a SparkSession and the folder that holds the tables
(``log_lines``, ``conf_names``, ``thresholds``) and returns a DataFrame.  Jobs
that store a result write it under a fresh folder in the shared checkpoint
folder unless a target is given, and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigscope import workspace
from rigscope.operators import baseline as bl
from rigscope.operators import causes, cycles, histogram, logs, orbits, profile
from rigscope.operators.quantiles import describe, exact_quantiles
from rigscope.sources import archive as archive_io
from rigscope.sources import tables

SAMPLE_COLUMNS = ("path", "line_no", "time", "cycle", "conf", "run", "x", "y", "z")


# --- parsing and cleaning -------------------------------------------------

def parse_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive line parsed by position; bad fields are NULL."""
    return logs.parse_samples(tables.log_lines(spark, folder))


def clean_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines with exactly seven parseable fields."""
    return logs.clean_logs(tables.log_lines(spark, folder))


def validate_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Line count, or a failure naming a bad line's path and line number."""
    return logs.validate_logs(tables.log_lines(spark, folder))


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw archive lines, valid or not."""
    return logs.count_lines(tables.log_lines(spark, folder))


def format_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Clean samples printed back in the rig's line format."""
    return logs.format_samples(clean_logs(spark, folder))


def rebase_runs(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Clean samples copied into n batches with run ids shifted by 255 each."""
    return logs.rebase_runs(clean_logs(spark, folder), n=n)


def list_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files with configuration folder, batch and line counts."""
    return logs.list_files(tables.log_lines(spark, folder))


def path_conf_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose folder configuration differs from their lines' conf."""
    return logs.path_conf_mismatch(tables.log_lines(spark, folder))


def dedupe_archive_listing(spark: SparkSession, folder: str,
                           target: str | None = None) -> DataFrame:
    """Archive with double-listed files collapsed, stored as a table."""
    out = target or workspace.new_path(spark, "archive-deduped")
    logs.dedupe_listing(tables.log_lines(spark, folder)).write.parquet(out)
    return spark.read.parquet(out).select("path", "line_no", "value")


def quarantine_invalid_lines(spark: SparkSession, folder: str,
                             target: str | None = None) -> DataFrame:
    """Invalid archive lines set aside in a quarantine table, with a one-row
    report of how many lines were quarantined (``<target>/report``)."""
    root = target or workspace.new_path(spark, "quarantine")
    logs.quarantine(tables.log_lines(spark, folder)).write.parquet(
        f"{root}/lines")
    stored = spark.read.parquet(f"{root}/lines")
    (stored.agg(F.count(F.lit(1)).alias("n_quarantined"),
                F.countDistinct("path").alias("n_files"))
     .write.parquet(f"{root}/report"))
    return stored.select("path", "line_no", "value", "n_fields", "length")


def log_file_quality(spark: SparkSession, folder: str,
                     target: str | None = None) -> DataFrame:
    """Per-file quality report, written next to a quarantine of bad lines."""
    root = target or workspace.new_path(spark, "archive-quality")
    lines = tables.log_lines(spark, folder)
    logs.quarantine(lines).write.parquet(f"{root}/quarantine")
    logs.file_quality(lines).write.parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report").select(
        "path", "n_lines", "n_valid", "n_invalid", "first_invalid", "n_repeated_rows",
        "max_length")


def archive_to_parquet(spark: SparkSession, folder: str,
                       target: str | None = None) -> DataFrame:
    """Parse the text archive once into a Parquet sample table partitioned by
    conf.  Rerunning overwrites the whole table, so a failed run leaves no
    partial or duplicate rows behind."""
    out = target or workspace.new_path(spark, "samples")
    samples = logs.clean_logs(tables.log_lines(spark, folder))
    archive_io.write_samples_table(samples, out, dedupe_lines=True)
    return archive_io.read_samples_table(spark, out).select(*SAMPLE_COLUMNS)


def rewrite_archive_batch(spark: SparkSession, folder: str, b: int = 1,
                          target: str | None = None) -> DataFrame:
    """Clean lines reprinted as replica batch b (runs shifted by 255 b) and
    stored as gzip text partitioned by conf and batch."""
    if not 0 <= b <= 99:
        raise ValueError("b must be in 0..99")
    out = target or workspace.new_path(spark, "archive-batch")
    clean = logs.clean_logs(tables.log_lines(spark, folder))
    shifted = clean.withColumn("run", F.col("run") + F.lit(255 * b)).withColumn(
        "batch", F.lit(b))
    lines = logs.format_samples(shifted, keep=("conf", "batch", "path", "line_no"))
    archive_io.write_log_text(lines, out, partition_by=("conf", "batch"),
                              order_by=("path", "line_no"))
    back = spark.read.text(out)
    return back.select(F.col("conf").cast("bigint").alias("conf"),
                       F.col("batch").cast("int").alias("batch"), "value")


# --- counts and ranges ----------------------------------------------------

def key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest run and cycle ids in the parsed archive."""
    return profile.key_ranges(parse_samples(spark, folder))


def count_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed samples per run, largest first."""
    return profile.count_by(parse_samples(spark, folder), "run")


def count_by_conf(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed samples per configuration, largest first."""
    return profile.count_by(parse_samples(spark, folder), "conf")


def count_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed samples per configuration name, largest first."""
    return profile.count_by_name(parse_samples(spark, folder), tables.conf_names(spark, folder))


def smallest_run(spark: SparkSession, folder: str) -> DataFrame:
    """All parsed samples of the run with the fewest rows."""
    return profile.smallest_run(parse_samples(spark, folder))


# --- cycle durations --------------------------------------------------------

def cycle_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Duration of every (conf, run, cycle) in the archive."""
    return cycles.durations(clean_logs(spark, folder))


def _durations_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle durations materialized in the shared folder, for jobs that read
    them more than once (quantile passes, scoring after fitting)."""
    return cycle_durations(spark, folder).checkpoint(eager=True)


def durations_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Durations per (run, cycle) whatever the conf, longest first."""
    d = cycles.durations(clean_logs(spark, folder), keys=("run", "cycle"))
    return cycles.largest_first(d, "duration", "run", "cycle")


def run_cycle_durations(spark: SparkSession, folder: str,
                        run: int | None = None) -> DataFrame:
    """Durations of the cycles of one run (default: the smallest run id),
    longest first."""
    clean = clean_logs(spark, folder)
    chosen = F.lit(run) if run is not None else clean.agg(F.min("run")).scalar()
    d = cycles.durations(clean.where(F.col("run") == chosen), keys=("cycle",))
    return cycles.largest_first(d, "duration", "cycle")


def longest_cycles(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k longest archived cycles, ranked."""
    return cycles.longest(cycle_durations(spark, folder), k)


def cycle_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle keys reused across files by restarted sessions."""
    return cycles.key_collisions(clean_logs(spark, folder))


def cycle_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Start-to-start period of every archived cycle within its run."""
    return cycles.periods(clean_logs(spark, folder))


def run_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per (conf, run): cycle counts, in-band counts and duration range."""
    return cycles.run_profile(cycle_durations(spark, folder))


def cycle_drive_setpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived cycle with its ratio, speed and drive setpoint."""
    return cycles.drive_setpoints(clean_logs(spark, folder))


def duration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per conf: count, mean, std, min, exact quartiles, max of durations
    below 6000 s."""
    d = cycles.below(_durations_table(spark, folder))
    return describe(d, ["conf"], "duration")


def duration_tail_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per conf: exact q95 and q99 of durations below 6000 s."""
    d = cycles.below(_durations_table(spark, folder))
    return exact_quantiles(d, ["conf"], "duration", {"q95": 0.95, "q99": 0.99})


def duration_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Histogram of durations below 6000 s over all configurations."""
    d = cycles.below(_durations_table(spark, folder))
    return histogram.histogram(d, "duration", bins)


def x_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Histogram of x over all clean samples."""
    return histogram.histogram(clean_logs(spark, folder), "x", bins)


def conf_duration_histograms(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Per conf, a duration histogram before ('all') and after ('band') the
    noise band, titled with the configuration's name."""
    d = _durations_table(spark, folder)
    staged = d.select("conf", "duration", F.lit("all").alias("stage")).unionByName(
        cycles.in_band(d).select("conf", "duration", F.lit("band").alias("stage")))
    h = histogram.grouped_histogram(staged, ["conf", "stage"], "duration", bins)
    named = bl.attach_names(h, tables.conf_names(spark, folder))
    return named.select("conf", "stage", "name", "bin", "lo", "hi", "cnt")


# --- baselines and scoring --------------------------------------------------

def archive_to_baseline(spark: SparkSession, folder: str, target: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    """Fit the slow-cycle threshold of every configuration from the whole
    archive and store it as a one-file Parquet baseline."""
    out = target or workspace.new_path(spark, "baseline")
    fitted = bl.fit_baseline(_durations_table(spark, folder), tables.conf_names(spark, folder))
    archive_io.write_baseline(fitted, out, overwrite=overwrite)
    return archive_io.read_baseline(spark, out)


def batch_slow_cycle_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Every cycle scored against its configuration's fitted q99."""
    d = _durations_table(spark, folder)
    return bl.score(d, bl.fit_q99(d))


def slow_cycle_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why each slow archived cycle took its time: a restarted rig, a pause in sampling, or slow rotation."""
    slow = batch_slow_cycle_alarms(spark, folder).where(F.col("alarm") & orbits.finite(F.col("duration"))).drop("alarm")
    return causes.slow_cycle_causes(clean_logs(spark, folder), slow.checkpoint(eager=True))


def conf_alarm_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per conf: cycles scored, alarms and their share."""
    return bl.alarm_rates(batch_slow_cycle_alarms(spark, folder))


def approx_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate in-band q99 per conf with exact cycle counts."""
    return bl.approx_baseline(cycle_durations(spark, folder))


def approx_cycle_counts(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per conf: exact row count and HyperLogLog estimates of distinct cycles
    and runs."""
    clean = clean_logs(spark, folder)
    return clean.groupBy("conf").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.struct("run", "cycle"), rsd).alias("cycles"),
        F.approx_count_distinct("run", rsd).alias("runs"))


def baseline_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Live thresholds next to thresholds freshly fitted from the archive."""
    fitted = bl.fit_q99(_durations_table(spark, folder))
    return bl.drift(tables.thresholds(spark, folder), fitted)


def update_thresholds(spark: SparkSession, folder: str,
                      target: str | None = None) -> DataFrame:
    """Upsert freshly fitted baselines into the threshold table and publish
    the result as a new version; readers see the old or the new version."""
    root = target or workspace.new_path(spark, "thresholds")
    fitted = bl.fit_baseline(_durations_table(spark, folder), tables.conf_names(spark, folder))
    merged = bl.merge_thresholds(tables.thresholds(spark, folder), fitted)
    version = archive_io.publish_version(merged, root)
    return spark.read.parquet(version).select("conf", "name", "q99", "source")


def threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Thresholds fitted on all runs but the newest, and the alarms they would raise in it."""
    return bl.backtest(_durations_table(spark, folder))


def drive_response(spark: SparkSession, folder: str) -> DataFrame:
    """How cycle duration follows the commanded drive level, per configuration."""
    return cycles.drive_response(cycle_durations(spark, folder))


# --- waveforms and orbits -----------------------------------------------------

def _cycle_tasks(spark: SparkSession, folder: str) -> int:
    return orbits.tasks_for(tables.log_lines(spark, folder))


def conf_cycle_shape(spark: SparkSession, folder: str) -> DataFrame:
    """The mean waveform of x, y and z over a rotation, per configuration."""
    return orbits.cycle_shape(clean_logs(spark, folder), tasks=_cycle_tasks(spark, folder))


def cycle_shape_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Archived cycles that vibrate unlike their configuration's mean waveform, whatever time they take."""
    waveforms = orbits.cycle_waveforms(clean_logs(spark, folder), tasks=_cycle_tasks(spark, folder))
    return orbits.shape_alarms(waveforms.checkpoint(eager=True))


def conf_phase_ellipse(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and half axes of every archived cycle's x-y orbit."""
    return orbits.fit_ellipses(clean_logs(spark, folder), tasks=_cycle_tasks(spark, folder))


# --- spectra ----------------------------------------------------------------

# Width in seconds of the blocks that number a run's samples: about 90,000
# samples per recording session at the rig's polling rate.
RUN_BLOCK_SECONDS = 60.0


def run_series(spark: SparkSession, folder: str) -> DataFrame:
    """Clean samples of every (conf, run), one per (path, line_no), with their
    0-based position ordered by time, then path, then line_no."""
    from rigscope.operators import sequence
    clean = clean_logs(spark, folder).select("conf", "run", "time", "path", "line_no", "x")
    return sequence.positions(clean, ["conf", "run"], ["time", "path", "line_no"],
                              block=sequence.time_block("time", RUN_BLOCK_SECONDS))


def run_spectrogram(spark: SparkSession, folder: str, fs: float = 100.0,
                    nperseg: int = 1000) -> DataFrame:
    """Short-time Fourier magnitude of x for every archived run."""
    from rigscope.operators import spectral
    return spectral.spectrogram(run_series(spark, folder), ["conf", "run"], fs=fs,
                                nperseg=nperseg)


# --- straight from a text archive ------------------------------------------

def baseline_from_text(spark: SparkSession, archive_root: str, names: DataFrame,
                       target: str | None = None, overwrite: bool = False,
                       glob: str | None = None) -> DataFrame:
    """Fit and store the baseline directly from gzip (or plain) log files
    under ``archive_root``, in any folder layout.  Partition columns of a
    ``conf=<c>/batch=<b>`` layout are dropped: the conf written in each line
    is the truth."""
    out = target or workspace.new_path(spark, "baseline")
    lines = archive_io.read_log_values(spark, archive_root, glob)
    durations = cycles.durations(logs.clean_logs(lines)).checkpoint(eager=True)
    archive_io.write_baseline(bl.fit_baseline(durations, names), out, overwrite=overwrite)
    return archive_io.read_baseline(spark, out)
