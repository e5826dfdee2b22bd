"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

The tests run each statement in DuckDB over the same Parquet tables, registered
as views under their table names, and compare the result with the Spark job.
Each constant is named for what it computes.  Quantiles use ``quantile_cont``
(exact, linear interpolation at p (n - 1)); values are compared after rounding.
"""

from __future__ import annotations

_TRIM = r"regexp_replace({f}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_INT = (r"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') "
        r"THEN TRY_CAST({t} AS BIGINT) END")
_REAL = (r"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
         r"THEN TRY_CAST({t} AS DOUBLE) "
         r"WHEN lower({t}) IN ('nan', '+nan', '-nan') THEN 'nan'::DOUBLE "
         r"WHEN lower({t}) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'inf'::DOUBLE "
         r"WHEN lower({t}) IN ('-inf', '-infinity') THEN '-inf'::DOUBLE END")
_FIELDS = (("time", _REAL), ("cycle", _INT), ("conf", _INT), ("run", _INT),
           ("x", _REAL), ("y", _REAL), ("z", _REAL))


def _parsed_cte() -> str:
    trimmed = ",\n         ".join(
        _TRIM.format(f=f"p[{i + 1}]") + f" AS f{i + 1}" for i in range(7))
    typed = ",\n         ".join(
        expr.format(t=f"f{i + 1}") + f" AS {name}" for i, (name, expr) in enumerate(_FIELDS))
    return f"""lines_split AS (
  SELECT path, line_no, value, string_split(replace(value, ',', ':'), ':') AS p
  FROM log_lines),
lines_trimmed AS (
  SELECT path, line_no, value, len(p) AS n_fields,
         {trimmed}
  FROM lines_split),
parsed AS (
  SELECT path, line_no, value, n_fields,
         {typed}
  FROM lines_trimmed),
clean AS (
  SELECT * FROM parsed
  WHERE n_fields = 7 AND time IS NOT NULL AND cycle IS NOT NULL AND conf IS NOT NULL
    AND run IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL),
durations AS (
  SELECT conf, run, cycle, max(time) - min(time) AS duration
  FROM clean WHERE NOT isnan(time) GROUP BY conf, run, cycle),
band AS (
  SELECT * FROM durations WHERE duration > 0.05 AND duration < 100),
fitted AS (
  SELECT conf, quantile_cont(duration, 0.99) AS q99 FROM band GROUP BY conf),
names_min AS (
  SELECT conf, min(name) AS name FROM conf_names GROUP BY conf)"""


# Parsed archive lines, shared by the statements below.
PARSED_LINES_CTE = _parsed_cte()


def _with(body: str) -> str:
    return f"WITH {PARSED_LINES_CTE}\n{body}"


PARSE_SAMPLES_SQL = _with(
    "SELECT path, line_no, time, cycle, conf, run, x, y, z FROM parsed")
CLEAN_LOGS_SQL = _with(
    "SELECT path, line_no, time, cycle, conf, run, x, y, z FROM clean")
COUNT_LINES_SQL = "SELECT count(*)::BIGINT AS cnt FROM log_lines"
KEY_RANGES_SQL = _with(
    "SELECT min(run) AS min_run, max(run) AS max_run, min(cycle) AS min_cycle, "
    "max(cycle) AS max_cycle FROM parsed")
COUNT_BY_RUN_SQL = _with(
    "SELECT run, count(*)::BIGINT AS cnt FROM parsed GROUP BY run ORDER BY cnt DESC")
COUNT_BY_CONF_SQL = _with(
    "SELECT conf, count(*)::BIGINT AS cnt FROM parsed GROUP BY conf ORDER BY cnt DESC")
COUNT_BY_NAME_SQL = _with(
    "SELECT n.name, count(*)::BIGINT AS cnt FROM parsed s JOIN conf_names n ON s.conf = n.conf "
    "GROUP BY n.name ORDER BY cnt DESC")
CYCLE_DURATIONS_SQL = _with("SELECT conf, run, cycle, duration FROM durations")
DURATIONS_BY_RUN_SQL = _with(
    "SELECT run, cycle, max(time) - min(time) AS duration FROM clean WHERE NOT isnan(time) "
    "GROUP BY run, cycle ORDER BY duration DESC")
RUN_CYCLE_DURATIONS_SQL = _with(
    "SELECT cycle, max(time) - min(time) AS duration FROM clean "
    "WHERE NOT isnan(time) AND run = (SELECT min(run) FROM clean) "
    "GROUP BY cycle ORDER BY duration DESC")
LONGEST_CYCLES_SQL = _with(
    "SELECT (row_number() OVER (ORDER BY duration DESC, conf, run, cycle))::INTEGER AS rank, "
    "conf, run, cycle, duration FROM durations "
    "ORDER BY duration DESC, conf, run, cycle LIMIT 20")
SMALLEST_RUN_SQL = _with(
    "SELECT path, line_no, time, cycle, conf, run, x, y, z FROM parsed WHERE run = ("
    "SELECT run FROM parsed WHERE run IS NOT NULL GROUP BY run "
    "ORDER BY count(*), run LIMIT 1)")
DURATION_SUMMARY_SQL = _with(
    "SELECT conf, count(*)::BIGINT AS count, avg(duration) AS mean, "
    "stddev_samp(duration) AS std, min(duration) AS min, "
    "quantile_cont(duration, 0.25) AS q25, quantile_cont(duration, 0.5) AS q50, "
    "quantile_cont(duration, 0.75) AS q75, max(duration) AS max "
    "FROM durations WHERE duration < 6000 GROUP BY conf")
DURATION_TAIL_QUANTILES_SQL = _with(
    "SELECT conf, quantile_cont(duration, 0.95) AS q95, quantile_cont(duration, 0.99) AS q99 "
    "FROM durations WHERE duration < 6000 GROUP BY conf")
ARCHIVE_TO_BASELINE_SQL = _with(
    "SELECT f.conf, n.name, f.q99 FROM fitted f LEFT JOIN names_min n ON f.conf = n.conf")
BATCH_SLOW_CYCLE_ALARMS_SQL = _with(
    "SELECT d.conf, d.run, d.cycle, d.duration, f.q99, d.duration > f.q99 AS alarm "
    "FROM durations d JOIN fitted f ON d.conf = f.conf")
CONF_ALARM_RATES_SQL = _with(
    "SELECT d.conf, max(f.q99) AS q99, count(*)::BIGINT AS n_cycles, "
    "count(*) FILTER (WHERE d.duration > f.q99)::BIGINT AS n_alarms, "
    "(count(*) FILTER (WHERE d.duration > f.q99))::DOUBLE / count(*) AS rate "
    "FROM durations d JOIN fitted f ON d.conf = f.conf GROUP BY d.conf")
BASELINE_DRIFT_SQL = _with(
    "SELECT coalesce(t.conf, f.conf) AS conf, t.q99::DOUBLE AS old_q99, f.q99 AS new_q99, "
    "f.q99 / t.q99::DOUBLE AS ratio "
    "FROM thresholds t FULL OUTER JOIN fitted f ON t.conf = f.conf")
UPDATE_THRESHOLDS_SQL = _with(
    "SELECT coalesce(t.conf, f.conf) AS conf, "
    "CASE WHEN f.conf IS NOT NULL THEN coalesce(t.name, n.name) ELSE t.name END AS name, "
    "CASE WHEN f.conf IS NOT NULL THEN f.q99 ELSE t.q99::DOUBLE END AS q99, "
    "CASE WHEN f.conf IS NOT NULL THEN 'fitted' ELSE 'kept' END AS source "
    "FROM thresholds t FULL OUTER JOIN fitted f ON t.conf = f.conf "
    "LEFT JOIN names_min n ON f.conf = n.conf")
RUN_DURATION_PROFILE_SQL = _with(
    "SELECT conf, run, count(*)::BIGINT AS n_cycles, "
    "count(*) FILTER (WHERE duration > 0.05 AND duration < 100)::BIGINT AS n_band, "
    "min(duration) AS min, avg(duration) AS mean, max(duration) AS max "
    "FROM durations GROUP BY conf, run")
CYCLE_KEY_COLLISIONS_SQL = _with(
    "SELECT conf, run, cycle, count(DISTINCT path)::BIGINT AS n_paths, count(*)::BIGINT AS n_rows, "
    "max(time) FILTER (WHERE NOT isnan(time)) - min(time) FILTER (WHERE NOT isnan(time)) "
    "AS duration FROM (SELECT DISTINCT ON (path, line_no) * FROM clean) "
    "GROUP BY conf, run, cycle HAVING count(DISTINCT path) >= 2")
CYCLE_DRIVE_SETPOINTS_SQL = _with(
    "SELECT conf, run, cycle, "
    "CASE WHEN conf BETWEEN 0 AND 17 THEN [0.90::DOUBLE, 0.95::DOUBLE, 0.98::DOUBLE][conf % 3 + 1] END AS ratio, "
    "CASE WHEN conf BETWEEN 0 AND 17 THEN [2.0::DOUBLE, 3.0, 5.0, 7.0, 8.0, 10.0][conf // 3 + 1] END AS speed, "
    "CASE WHEN conf NOT BETWEEN 0 AND 17 THEN NULL WHEN cycle = 0 THEN 4095 ELSE "
    "trunc([0.90::DOUBLE, 0.95::DOUBLE, 0.98::DOUBLE][conf % 3 + 1] * 4095.0 + "
    "(1.0::DOUBLE - [0.90::DOUBLE, 0.95::DOUBLE, 0.98::DOUBLE][conf % 3 + 1]) * 4095.0 "
    "* sin(cycle::DOUBLE / [2.0::DOUBLE, 3.0, 5.0, 7.0, 8.0, 10.0][conf // 3 + 1]))::INTEGER END "
    "AS setpoint FROM (SELECT DISTINCT conf, run, cycle FROM clean)")
LIST_LOG_FILES_SQL = (
    "SELECT path, "
    "CASE WHEN regexp_matches(path, 'configs/[^/]*/') THEN "
    r"(CASE WHEN regexp_full_match(regexp_extract(path, 'configs/([^/]*)/', 1), '[+-]?[0-9]+') "
    "THEN TRY_CAST(regexp_extract(path, 'configs/([^/]*)/', 1) AS BIGINT) END) END AS folder_conf, "
    "CASE WHEN regexp_matches(path, 'batch_[0-9]{2}') THEN "
    "regexp_extract(path, 'batch_([0-9]{2})', 1)::INTEGER END AS batch, "
    "count(DISTINCT line_no)::BIGINT AS n_lines, count(*)::BIGINT AS n_listed "
    "FROM log_lines GROUP BY path")
DEDUPE_ARCHIVE_LISTING_SQL = (
    "SELECT DISTINCT ON (path, line_no) path, line_no, value FROM log_lines")
QUARANTINE_INVALID_LINES_SQL = _with(
    "SELECT DISTINCT ON (path, line_no) path, line_no, value, n_fields::INTEGER AS n_fields, "
    "length(value)::INTEGER AS length FROM parsed "
    "WHERE NOT (n_fields = 7 AND time IS NOT NULL AND cycle IS NOT NULL AND conf IS NOT NULL "
    "AND run IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL)")
ARCHIVE_TO_PARQUET_SQL = _with(
    "SELECT DISTINCT ON (path, line_no) path, line_no, time, cycle, conf, run, x, y, z "
    "FROM clean")
REBASE_RUNS_SQL = _with(
    "SELECT path, line_no, time, cycle, conf, run + 255 * b AS run, x, y, z, b::INTEGER AS batch "
    "FROM (SELECT *, unnest(range(4)) AS b FROM clean)")


# NaN test on x that also catches NaNs with a sign or payload, which DuckDB's
# isnan() does not report.
_NAN_X = "(isnan(x) OR lower(x::VARCHAR) LIKE '%nan%')"


def _field_exprs(parts: str) -> str:
    cols = []
    for i, (name, expr) in enumerate(_FIELDS):
        t = _TRIM.format(f=f"{parts}[{i + 1}]")
        cols.append(expr.format(t=t) + f" AS {name}")
    return ", ".join(cols)


_COMPLETE = ("n_fields = 7 AND time IS NOT NULL AND cycle IS NOT NULL AND conf IS NOT NULL "
             "AND run IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL")

# Topic records whose value is UTF-8 and a valid log line, parsed.
VALID_RECORDS_CTE = (
    "rec_text AS (SELECT partition, \"offset\", \"timestamp\", "
    "CASE WHEN key IS NULL THEN NULL ELSE try(decode(key)) END AS device, "
    "try(decode(value)) AS text FROM stream_records), "
    "rec_split AS (SELECT *, string_split(replace(text, ',', ':'), ':') AS p FROM rec_text "
    "WHERE text IS NOT NULL), "
    "rec_parsed AS (SELECT partition, \"offset\", \"timestamp\", device, text, "
    "len(p) AS n_fields, " + _field_exprs("p") + " FROM rec_split), "
    "rec_valid AS (SELECT * FROM rec_parsed WHERE " + _COMPLETE + "), "
    "rec_measured AS (SELECT * FROM rec_valid WHERE NOT isnan(time))")

# Raw readings once per (capture, seq), with position and rig labels.
LABELLED_READINGS_CTE = (
    "rd AS (SELECT DISTINCT ON (capture, seq) * FROM raw_readings), "
    "rd_pos AS (SELECT *, coalesce(x >= 0 AND NOT " + _NAN_X + ", false) AS pos, "
    "row_number() OVER (PARTITION BY capture ORDER BY seq) - 1 AS idx FROM rd), "
    "rd_edge AS (SELECT *, pos AND NOT coalesce(lag(pos) OVER (PARTITION BY capture "
    "ORDER BY seq), false) AS edge FROM rd_pos), "
    "rd_cyc AS (SELECT *, (sum(edge::INTEGER) OVER (PARTITION BY capture ORDER BY seq "
    "ROWS UNBOUNDED PRECEDING))::BIGINT AS cycle FROM rd_edge), "
    "rd_lab AS (SELECT *, cycle // 500 AS run, (cycle // 500) % 18 AS conf FROM rd_cyc)")


def _line(time: str, cycle: str, conf: str, run: str, x: str, y: str, z: str) -> str:
    return (f"printf('%.6f', {time}) || ':' || {cycle}::VARCHAR || ':' || {conf}::VARCHAR "
            f"|| ':' || {run}::VARCHAR || ':' || printf('%.6f', {x}) || ',' || "
            f"printf('%.6f', {y}) || ',' || printf('%.6f', {z})")


def _histogram(values_sql: str, keys: tuple[str, ...], bins: int) -> str:
    """Equal-width histogram per group; ``values_sql`` yields keys and v."""
    k = ", ".join(keys)
    kp = (k + ", ") if keys else ""
    on = " AND ".join([f"e.{c} IS NOT DISTINCT FROM v.{c}" for c in keys] + ["TRUE"])
    grp = f"GROUP BY {k}" if keys else ""
    return (
        f"WITH v AS (SELECT {kp}v FROM ({values_sql}) WHERE v IS NOT NULL AND NOT isnan(v)), "
        f"r AS (SELECT {kp}min(v) AS lo0, max(v) AS hi0 FROM v {grp}), "
        "b AS (SELECT *, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, "
        "CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r WHERE lo0 IS NOT NULL), "
        f"e AS (SELECT {kp}i AS bin, lo + i::DOUBLE * ((hi - lo) / {bins}.0) AS e_lo, "
        f"CASE WHEN i + 1 = {bins} THEN hi ELSE lo + (i + 1)::DOUBLE * ((hi - lo) / {bins}.0) "
        f"END AS e_hi FROM b, range({bins}) AS t(i)) "
        f"SELECT {', '.join('e.' + c for c in keys) + ', ' if keys else ''}e.bin::INTEGER AS bin, "
        "e.e_lo AS lo, e.e_hi AS hi, count(v.v)::BIGINT AS cnt FROM e LEFT JOIN v ON "
        f"{on} AND v.v >= e.e_lo AND (v.v < e.e_hi OR (e.bin = {bins - 1} AND v.v <= e.e_hi)) "
        f"GROUP BY {', '.join('e.' + c for c in keys) + ', ' if keys else ''}e.bin, e.e_lo, e.e_hi")


READING_GAPS_SQL = (
    "SELECT capture, count(*)::BIGINT AS n_rows, count(DISTINCT seq)::BIGINT AS n_readings, "
    "max(seq) AS max_seq, (max(seq) + 1 - count(DISTINCT seq))::BIGINT AS n_missing, "
    "(count(*) - count(DISTINCT seq))::BIGINT AS n_resent, "
    "(count(DISTINCT seq) FILTER (WHERE " + _NAN_X + "))::BIGINT AS n_nan, "
    "max(time) - min(time) AS span_s FROM raw_readings GROUP BY capture")
SAMPLING_RATE_SQL = (
    "WITH b AS (SELECT capture, seq // 10000 AS block, max(time) AS t FROM raw_readings "
    "GROUP BY capture, seq // 10000), "
    "c AS (SELECT capture, max(seq) AS m FROM raw_readings GROUP BY capture) "
    "SELECT b.capture, b.block, CASE WHEN b.block >= 1 AND p.t IS NOT NULL "
    "THEN 10000.0 / (b.t - p.t) END AS hz FROM b JOIN c ON b.capture = c.capture "
    "LEFT JOIN b AS p ON p.capture = b.capture AND p.block = b.block - 1 "
    "WHERE c.m >= (b.block + 1) * 10000 - 1")
SLICE_SERIES_SQL = (
    f"WITH {LABELLED_READINGS_CTE} SELECT capture, idx, seq, x, y, z FROM rd_lab "
    "WHERE idx >= 0 AND idx < 2000")
PHASE_PORTRAIT_SQL = (
    f"WITH {LABELLED_READINGS_CTE} SELECT capture, idx, x, y FROM rd_lab "
    "WHERE idx >= 0 AND idx < 2500")
SEGMENT_CYCLES_SQL = f"WITH {LABELLED_READINGS_CTE} SELECT capture, seq, edge, cycle FROM rd_lab"
UNROLLED_PORTRAIT_SQL = (
    f"WITH {LABELLED_READINGS_CTE} SELECT capture, idx, cycle, x + 2.0 * cycle AS u, y "
    "FROM rd_lab WHERE idx >= 35000 AND idx < 40000")
LIVE_SEGMENT_READINGS_SQL = (
    f"WITH {LABELLED_READINGS_CTE} SELECT capture, seq, edge, cycle, run, conf FROM rd_lab")
ARCHIVE_RAW_READINGS_SQL = (
    f"WITH {LABELLED_READINGS_CTE} SELECT capture, seq, conf, "
    + _line("time", "cycle", "conf", "run", "x", "y", "z") + " AS value FROM rd_lab")
PUBLISH_RAW_READINGS_SQL = (
    f"WITH {LABELLED_READINGS_CTE} SELECT encode(capture) AS key, encode("
    + _line("time", "cycle", "conf", "run", "x", "y", "z") + ") AS value, seq FROM rd_lab")

_SIGNED = "(CASE WHEN {h} * 256 + {l} >= 32768 THEN {h} * 256 + {l} - 65536 ELSE {h} * 256 + {l} END)"


def _signed(c: str) -> str:
    return _SIGNED.format(h=f"{c}_h", l=f"{c}_l")


_DECODED = (
    f"{_signed('accel_xout')}::DOUBLE * (16 / 32768) AS accel_x, "
    f"{_signed('accel_yout')}::DOUBLE * (16 / 32768) AS accel_y, "
    f"{_signed('accel_zout')}::DOUBLE * (16 / 32768) AS accel_z, "
    f"{_signed('temp_out')}::DOUBLE / 340.0 + 36.53 AS temp_c, "
    f"{_signed('gyro_xout')}::INTEGER AS gyro_x, "
    f"{_signed('gyro_yout')}::INTEGER AS gyro_y, "
    f"{_signed('gyro_zout')}::INTEGER AS gyro_z")
DECODE_REGISTER_DUMPS_SQL = f"SELECT path, line_no, {_DECODED} FROM register_dumps"
REGISTER_TRACES_SQL = (
    "SELECT path, idx, accel_x, accel_y, accel_z, temp_c, gyro_x, gyro_y, gyro_z FROM ("
    f"SELECT path, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS idx, {_DECODED} "
    "FROM (SELECT DISTINCT ON (path, line_no) * FROM register_dumps)) WHERE idx >= 0 AND idx < 2000")
LATE_RECORD_REPORT_SQL = (
    "SELECT partition, \"offset\", timezone('UTC', \"timestamp\") AS \"timestamp\", "
    "(epoch_us(prior) - epoch_us(\"timestamp\")) / 1e6 AS lag_s FROM ("
    "SELECT partition, \"offset\", \"timestamp\", max(\"timestamp\") OVER (PARTITION BY partition "
    "ORDER BY \"offset\" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior "
    "FROM stream_records) WHERE epoch_us(prior) - epoch_us(\"timestamp\") > 5000000")
DEDUPE_STREAM_RECORDS_SQL = (
    "SELECT partition, \"offset\", timezone('UTC', \"timestamp\") AS \"timestamp\", key, value FROM ("
    "SELECT *, row_number() OVER (PARTITION BY key, value, \"timestamp\" "
    "ORDER BY partition, \"offset\") AS rn FROM stream_records) WHERE rn = 1")
_WINDOWED = (
    f"WITH {VALID_RECORDS_CTE}, "
    "w AS (SELECT *, epoch_us(\"timestamp\") // 5000000 * 5000000 AS b FROM rec_measured), "
    "ww AS (SELECT *, b AS ws FROM w UNION ALL SELECT *, b - 5000000 AS ws FROM w), "
    "agg AS (SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, "
    "ws, device, conf, cycle, min(time) AS mint, max(time) AS maxt, count(*)::BIGINT AS n "
    "FROM ww GROUP BY ws, device, conf, cycle), "
    "closed AS (SELECT * FROM agg WHERE ws + 10000000 <= "
    "(SELECT max(epoch_us(\"timestamp\")) FROM stream_records) - 5000000) ")
WINDOWED_CYCLES_SQL = (
    _WINDOWED + "SELECT window_start, window_end, device, conf, cycle, mint, maxt, n FROM closed")
LIVE_SLOW_CYCLE_ALARMS_SQL = (
    _WINDOWED + "SELECT c.window_start, c.window_end, c.device, c.conf, c.cycle, "
    "t.q99::DOUBLE AS q99, c.maxt - c.mint AS duration_s, "
    "CASE WHEN isnan(t.q99) THEN false ELSE c.maxt - c.mint > t.q99::DOUBLE END AS alarm "
    "FROM closed c JOIN thresholds t ON c.conf = t.conf")
LIVE_CYCLE_DURATIONS_SQL = (
    f"WITH {VALID_RECORDS_CTE} SELECT device, conf, run, cycle, count(*)::BIGINT AS n, "
    "timezone('UTC', min(\"timestamp\")) AS first_ts, timezone('UTC', max(\"timestamp\")) AS last_ts, "
    "max(time) - min(time) AS duration "
    "FROM rec_measured GROUP BY device, conf, run, cycle")
STREAM_TO_ARCHIVE_SQL = (
    f"WITH {VALID_RECORDS_CTE} SELECT partition, \"offset\", conf, "
    r"regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS value FROM rec_valid")
FORMAT_SAMPLES_SQL = _with(
    "SELECT path, line_no, " + _line("time", "cycle", "conf", "run", "x", "y", "z")
    + " AS value FROM clean")
REWRITE_ARCHIVE_BATCH_SQL = _with(
    "SELECT conf, 1 AS batch, " + _line("time", "cycle", "conf", "(run + 255)", "x", "y", "z")
    + " AS value FROM clean")
LOG_FILE_QUALITY_SQL = _with(
    "SELECT path, count(*)::BIGINT AS n_lines, (count(*) FILTER (WHERE ok))::BIGINT AS n_valid, "
    "(count(*) FILTER (WHERE NOT ok))::BIGINT AS n_invalid, "
    "min(line_no) FILTER (WHERE NOT ok) AS first_invalid, (sum(n) - count(*))::BIGINT AS "
    "n_repeated_rows, max(len)::INTEGER AS max_length FROM ("
    "SELECT path, line_no, count(*) AS n, bool_and(" + _COMPLETE + ") AS ok, "
    "max(length(value)) AS len FROM parsed GROUP BY path, line_no) GROUP BY path")
PATH_CONF_MISMATCH_SQL = _with(
    "SELECT path, folder_conf, count(*)::BIGINT AS n_valid, "
    "(count(*) FILTER (WHERE folder_conf IS NULL OR conf <> folder_conf))::BIGINT AS n_other_conf, "
    "list_sort(list_distinct(list(conf))) AS confs FROM ("
    "SELECT v.*, CASE WHEN regexp_matches(path, 'configs/[^/]*/') THEN (CASE WHEN "
    "regexp_full_match(regexp_extract(path, 'configs/([^/]*)/', 1), '[+-]?[0-9]+') THEN "
    "TRY_CAST(regexp_extract(path, 'configs/([^/]*)/', 1) AS BIGINT) END) END AS folder_conf "
    "FROM (SELECT DISTINCT ON (path, line_no) path, line_no, conf FROM clean) v) "
    "GROUP BY path, folder_conf")
DURATION_HISTOGRAM_SQL = _with(
    "SELECT * FROM (" + _histogram("SELECT duration AS v FROM durations WHERE duration < 6000",
                                   (), 50) + ")")
X_HISTOGRAM_SQL = _with("SELECT * FROM (" + _histogram("SELECT x AS v FROM clean", (), 50) + ")")
CONF_DURATION_HISTOGRAMS_SQL = _with(
    "SELECT h.conf, h.stage, n.name, h.bin, h.lo, h.hi, h.cnt FROM (" + _histogram(
        "SELECT conf, 'all' AS stage, duration AS v FROM durations UNION ALL "
        "SELECT conf, 'band' AS stage, duration AS v FROM band", ("conf", "stage"), 10)
    + ") h LEFT JOIN names_min n ON h.conf = n.conf")


def _stft(series_sql: str, keys: tuple[str, ...], nperseg: int = 1000, fs: float = 100.0) -> str:
    """Direct DFT of the short-time frames of ``series_sql`` (keys, idx, x)."""
    hop = nperseg // 2
    k = ", ".join(keys)
    on = " AND ".join(f"f.{c} = d.{c}" for c in keys)
    return (
        f"ser AS ({series_sql}), "
        f"nn AS (SELECT {k}, count(*) AS n FROM ser GROUP BY {k}), "
        f"fr AS (SELECT {k}, unnest(range(0, (n + {hop - 1}) // {hop} + 1)) AS frame FROM nn), "
        f"pts AS (SELECT {k}, idx // {hop} + 1 AS frame, idx % {hop} AS m, x FROM ser "
        f"UNION ALL SELECT {k}, idx // {hop} AS frame, idx % {hop} + {hop} AS m, x FROM ser), "
        f"wp AS (SELECT {k}, frame, m, x * (0.5 - 0.5 * cos(2 * pi() * m / {nperseg})) AS wx "
        f"FROM pts), "
        f"kb AS (SELECT unnest(range(0, {nperseg // 2 + 1})) AS bin), "
        f"dft AS (SELECT {k}, frame, bin, sum(wx * cos(2 * pi() * ((bin * m) % {nperseg}) / {nperseg})) AS re, "
        f"sum(wx * sin(2 * pi() * ((bin * m) % {nperseg}) / {nperseg})) AS im FROM wp, kb "
        f"GROUP BY {k}, frame, bin), "
        f"wsum AS (SELECT sum(0.5 - 0.5 * cos(2 * pi() * m / {nperseg})) AS s "
        f"FROM (SELECT unnest(range(0, {nperseg})) AS m)), "
        f"spec AS (SELECT {', '.join('f.' + c for c in keys)}, f.frame::INTEGER AS frame, "
        f"kb.bin::INTEGER AS bin, f.frame * {hop} / {fs} AS t, kb.bin * {fs} / {nperseg} AS freq, "
        f"coalesce(sqrt(d.re * d.re + d.im * d.im), 0) / (SELECT s FROM wsum) AS magnitude "
        f"FROM fr f CROSS JOIN kb LEFT JOIN dft d ON {on} AND f.frame = d.frame AND kb.bin = d.bin)")


_READING_SERIES = (
    "SELECT capture, row_number() OVER (PARTITION BY capture ORDER BY seq) - 1 AS idx, "
    f"CASE WHEN {_NAN_X} THEN 0.0 ELSE x END AS x "
    "FROM (SELECT DISTINCT ON (capture, seq) capture, seq, x FROM raw_readings)")
_RUN_SERIES = (
    "SELECT conf, run, row_number() OVER (PARTITION BY conf, run ORDER BY time, path, line_no) "
    f"- 1 AS idx, CASE WHEN {_NAN_X} THEN 0.0 ELSE x END AS x "
    "FROM (SELECT DISTINCT ON (path, line_no) * FROM clean)")
SPECTROGRAM_SQL = (
    "WITH " + _stft(_READING_SERIES, ("capture",))
    + " SELECT capture, frame, bin, t, freq, magnitude FROM spec")
RUN_SPECTROGRAM_SQL = (
    f"WITH {PARSED_LINES_CTE}, " + _stft(_RUN_SERIES, ("conf", "run"))
    + " SELECT conf, run, frame, bin, t, freq, magnitude FROM spec")
DOMINANT_FREQUENCY_SQL = (
    "WITH " + _stft(_READING_SERIES, ("capture",))
    + ", top AS (SELECT capture, frame, max(magnitude) AS mx FROM spec WHERE bin >= 1 "
    "GROUP BY capture, frame) "
    "SELECT s.capture, s.frame, min(s.bin) AS bin, arg_min(s.freq, s.bin) AS freq, "
    "arg_min(s.magnitude, s.bin) AS magnitude FROM spec s JOIN top USING (capture, frame) "
    "WHERE s.bin >= 1 AND s.magnitude >= top.mx * (1 - 1e-9) GROUP BY s.capture, s.frame")

CYCLE_PERIODS_SQL = _with(
    "SELECT conf, run, cycle, start, CASE WHEN lead(cycle) OVER w = cycle + 1 "
    "THEN lead(start) OVER w - start END AS period, duration FROM ("
    "SELECT conf, run, cycle, min(time) AS start, max(time) - min(time) AS duration "
    "FROM clean WHERE NOT isnan(time) GROUP BY conf, run, cycle) "
    "WINDOW w AS (PARTITION BY conf, run ORDER BY cycle)")
LIVE_SAMPLING_RATE_SQL = (
    f"WITH {VALID_RECORDS_CTE}, "
    "w AS (SELECT *, epoch_us(\"timestamp\") // 10000000 * 10000000 AS ws FROM rec_measured), "
    "agg AS (SELECT ws, device, count(*)::BIGINT AS n, min(time) AS mint, max(time) AS maxt "
    "FROM w GROUP BY ws, device) "
    "SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, "
    "device, n, n / 10.0 AS rate_hz, CASE WHEN maxt > mint THEN (n - 1) / (maxt - mint) END "
    "AS rig_hz FROM agg WHERE ws + 10000000 <= "
    "(SELECT max(epoch_us(\"timestamp\")) FROM stream_records) - 5000000")

# Query name -> reference SQL.
THRESHOLD_BACKTEST_SQL = _with(
    "SELECT n.conf, n.run, (SELECT count(*) FROM band b WHERE b.conf = n.conf AND b.run < n.run)::BIGINT AS n_fit, "
    "max(f.q99) AS q99, count(*)::BIGINT AS n_cycles, "
    "CASE WHEN max(f.q99) IS NOT NULL THEN count(*) FILTER (WHERE d.duration > f.q99 AND NOT isnan(d.duration)) END::BIGINT AS n_alarms "
    "FROM (SELECT conf, max(run) AS run FROM durations GROUP BY conf) n JOIN durations d ON d.conf = n.conf AND d.run = n.run "
    "LEFT JOIN (SELECT b.conf, quantile_cont(b.duration, 0.99) AS q99 FROM band b "
    "WHERE b.run < (SELECT max(run) FROM durations m WHERE m.conf = b.conf) GROUP BY b.conf) f ON f.conf = n.conf GROUP BY n.conf, n.run")
DRIVE_RESPONSE_SQL = (
    f"WITH levels AS ({CYCLE_DRIVE_SETPOINTS_SQL}), {PARSED_LINES_CTE}, "
    "used AS (SELECT conf, setpoint::DOUBLE AS s, duration AS d FROM band JOIN levels USING (conf, run, cycle) WHERE setpoint IS NOT NULL), "
    "ok AS (SELECT conf, max(s) > min(s) AND max(d) - min(d) >= 1e-7 AS varied FROM used GROUP BY conf) "
    "SELECT conf, count(*)::BIGINT AS n_cycles, CASE WHEN any_value(varied) THEN regr_slope(d, s) END AS slope, "
    "CASE WHEN any_value(varied) THEN regr_intercept(d, s) END AS intercept, CASE WHEN any_value(varied) THEN corr(s, d) END AS corr "
    "FROM used JOIN ok USING (conf) GROUP BY conf")
CONF_CYCLE_SHAPE_SQL = _with(
    "SELECT conf, least(floor((time - t0) / (t1 - t0) * 50), 49)::INTEGER AS bin, count(*)::BIGINT AS n, "
    "avg(x) FILTER (WHERE isfinite(x)) AS mean_x, avg(y) FILTER (WHERE isfinite(y)) AS mean_y, avg(z) FILTER (WHERE isfinite(z)) AS mean_z "
    "FROM (SELECT DISTINCT ON (path, line_no) * FROM clean WHERE NOT isnan(time)) JOIN "
    "(SELECT conf, run, cycle, min(time) AS t0, max(time) AS t1 FROM clean WHERE NOT isnan(time) GROUP BY conf, run, cycle) USING (conf, run, cycle) "
    "WHERE t1 - t0 > 0.05 AND t1 - t0 < 100 GROUP BY 1, 2")
PUBLISH_LIVE_ALARMS_SQL = (
    f"WITH alarms AS (SELECT * FROM ({LIVE_SLOW_CYCLE_ALARMS_SQL}) WHERE alarm) "
    "SELECT window_start, window_end, device, conf, cycle, q99, duration_s FROM alarms a WHERE NOT EXISTS ("
    "SELECT 1 FROM alarms b WHERE b.window_start = a.window_start - INTERVAL 5 SECOND AND b.device IS NOT DISTINCT FROM a.device "
    "AND b.conf = a.conf AND b.cycle = a.cycle)")
LIVE_RIG_OUTAGES_SQL = (
    "WITH seen AS (SELECT decode(key) AS device, \"timestamp\" AS silent_from, "
    "lead(\"timestamp\") OVER (PARTITION BY key ORDER BY \"timestamp\") AS back_at FROM stream_records WHERE key IS NOT NULL), "
    "timed AS (SELECT *, epoch_us(coalesce(back_at, (SELECT max(\"timestamp\") FROM stream_records))) - epoch_us(silent_from) AS us FROM seen) "
    "SELECT device, silent_from, back_at, us / 1e6 AS silence_s FROM timed WHERE us > 10000000")
SLOW_CYCLE_CAUSES_SQL = _with(
    ", slow AS (SELECT conf, run, cycle, duration, q99 FROM durations JOIN fitted USING (conf) WHERE duration > q99 AND isfinite(duration)), "
    "steps AS (SELECT conf, run, cycle, time - lag(time) OVER (PARTITION BY conf, run, cycle ORDER BY time) AS step "
    "FROM (SELECT DISTINCT conf, run, cycle, time FROM clean JOIN slow USING (conf, run, cycle) WHERE NOT isnan(time))), "
    "pauses AS (SELECT conf, run, cycle, max(step) - median(step) AS pause_s FROM steps GROUP BY conf, run, cycle), "
    "files AS (SELECT conf, run, cycle, count(DISTINCT path)::BIGINT AS n_paths FROM clean GROUP BY conf, run, cycle) "
    "SELECT conf, run, cycle, duration, q99, n_paths, pause_s, CASE WHEN n_paths > 1 THEN 'restart' "
    "WHEN duration - pause_s <= q99 THEN 'pause' ELSE 'slow' END AS cause "
    "FROM slow JOIN pauses USING (conf, run, cycle) JOIN files USING (conf, run, cycle)")
CYCLE_SHAPE_ALARMS_SQL = _with(
    ", spans AS (SELECT conf, run, cycle, min(time) AS t0, max(time) AS t1 FROM clean WHERE NOT isnan(time) GROUP BY conf, run, cycle), "
    "ends AS (SELECT path, min(line_no) AS a, max(line_no) AS b FROM clean GROUP BY path), "
    "cut AS (SELECT DISTINCT conf, run, cycle FROM clean JOIN ends USING (path) WHERE line_no IN (a, b)), "
    "used AS (SELECT conf, run, cycle, least(floor((time - t0) / (t1 - t0) * 50), 49) AS bin, unnest(['x', 'y', 'z']) AS channel, unnest([x, y, z]) AS v "
    "FROM (SELECT DISTINCT ON (path, line_no) * FROM clean WHERE NOT isnan(time)) JOIN spans USING (conf, run, cycle) "
    "ANTI JOIN cut USING (conf, run, cycle) WHERE t1 - t0 > 0.05 AND t1 - t0 < 100), "
    "reference AS (SELECT conf, bin, channel, avg(v) AS r FROM used WHERE isfinite(v) GROUP BY ALL), "
    "own AS (SELECT conf, run, cycle, bin, channel, avg(v) FILTER (WHERE isfinite(v)) AS m FROM used GROUP BY ALL), "
    "scores AS (SELECT conf, run, cycle, sqrt(avg((m - r) * (m - r))) AS score FROM own LEFT JOIN reference USING (conf, bin, channel) GROUP BY ALL), "
    "limits AS (SELECT conf, quantile_cont(score, 0.99) AS q99 FROM scores GROUP BY conf) "
    "SELECT conf, run, cycle, score, q99, coalesce(score > q99 + 1e-9, false) AS alarm FROM scores JOIN limits USING (conf)")
ORDER_TRACKING_SQL = (
    "WITH once AS (SELECT DISTINCT ON (capture, seq) capture, seq, time, x, y, z FROM long_recordings), "
    f"signs AS (SELECT * REPLACE (if({_NAN_X}, 0, x) AS x), x >= 0 AND NOT {_NAN_X} AS up FROM once), "
    "edges AS (SELECT *, up AND NOT coalesce(lag(up) OVER w, false) AS edge FROM signs WINDOW w AS (PARTITION BY capture ORDER BY seq)), "
    "counted AS (SELECT *, sum(edge::INT) OVER (PARTITION BY capture ORDER BY seq) AS cycle FROM edges), "
    "turns AS (SELECT capture, cycle, time AS t0, lead(time) OVER w AS t1, seq AS s0, lead(seq) OVER w AS s1 FROM counted WHERE edge "
    "WINDOW w AS (PARTITION BY capture ORDER BY seq)), "
    "points AS (SELECT t.capture, t.cycle, seq, (time - t0) / (t1 - t0) AS p, 1 / (t1 - t0) AS speed_hz, "
    "unnest(['x', 'y', 'z']) AS channel, unnest([x, y, z]) AS v "
    "FROM turns t JOIN counted c ON c.capture = t.capture AND (c.cycle = t.cycle OR c.seq = t.s1) WHERE t1 - t0 > 0.05 AND t1 - t0 < 100), "
    "waves AS (SELECT *, v * cos(2 * pi() * harmonic * p) AS re, v * sin(2 * pi() * harmonic * p) AS im FROM points, range(1, 11) h(harmonic)), "
    "pieces AS (SELECT *, (re + lag(re) OVER w) / 2 * (p - lag(p) OVER w) AS dre, (im + lag(im) OVER w) / 2 * (p - lag(p) OVER w) AS dim FROM waves "
    "WINDOW w AS (PARTITION BY capture, cycle, harmonic, channel ORDER BY seq)), "
    "amps AS (SELECT capture, cycle, harmonic, channel, any_value(speed_hz) AS speed_hz, 2 * sqrt(sum(dre) ** 2 + sum(dim) ** 2) AS amp FROM pieces GROUP BY ALL) "
    "SELECT capture, cycle::BIGINT, harmonic::INT, any_value(speed_hz), max(amp) FILTER (WHERE channel = 'x'), max(amp) FILTER (WHERE channel = 'y'), "
    "max(amp) FILTER (WHERE channel = 'z') FROM amps GROUP BY capture, cycle, harmonic")

QUERIES = {
    "parse_samples": PARSE_SAMPLES_SQL,
    "clean_logs": CLEAN_LOGS_SQL,
    "count_lines": COUNT_LINES_SQL,
    "key_ranges": KEY_RANGES_SQL,
    "count_by_run": COUNT_BY_RUN_SQL,
    "count_by_conf": COUNT_BY_CONF_SQL,
    "count_by_name": COUNT_BY_NAME_SQL,
    "cycle_durations": CYCLE_DURATIONS_SQL,
    "durations_by_run": DURATIONS_BY_RUN_SQL,
    "run_cycle_durations": RUN_CYCLE_DURATIONS_SQL,
    "longest_cycles": LONGEST_CYCLES_SQL,
    "smallest_run": SMALLEST_RUN_SQL,
    "duration_summary": DURATION_SUMMARY_SQL,
    "duration_tail_quantiles": DURATION_TAIL_QUANTILES_SQL,
    "archive_to_baseline": ARCHIVE_TO_BASELINE_SQL,
    "batch_slow_cycle_alarms": BATCH_SLOW_CYCLE_ALARMS_SQL,
    "conf_alarm_rates": CONF_ALARM_RATES_SQL,
    "baseline_drift": BASELINE_DRIFT_SQL,
    "update_thresholds": UPDATE_THRESHOLDS_SQL,
    "run_duration_profile": RUN_DURATION_PROFILE_SQL,
    "cycle_key_collisions": CYCLE_KEY_COLLISIONS_SQL,
    "cycle_drive_setpoints": CYCLE_DRIVE_SETPOINTS_SQL,
    "list_log_files": LIST_LOG_FILES_SQL,
    "dedupe_archive_listing": DEDUPE_ARCHIVE_LISTING_SQL,
    "quarantine_invalid_lines": QUARANTINE_INVALID_LINES_SQL,
    "archive_to_parquet": ARCHIVE_TO_PARQUET_SQL,
    "rebase_runs": REBASE_RUNS_SQL,
    "reading_gaps": READING_GAPS_SQL,
    "sampling_rate": SAMPLING_RATE_SQL,
    "slice_series": SLICE_SERIES_SQL,
    "phase_portrait": PHASE_PORTRAIT_SQL,
    "segment_cycles": SEGMENT_CYCLES_SQL,
    "unrolled_portrait": UNROLLED_PORTRAIT_SQL,
    "live_segment_readings": LIVE_SEGMENT_READINGS_SQL,
    "archive_raw_readings": ARCHIVE_RAW_READINGS_SQL,
    "publish_raw_readings": PUBLISH_RAW_READINGS_SQL,
    "decode_register_dumps": DECODE_REGISTER_DUMPS_SQL,
    "register_traces": REGISTER_TRACES_SQL,
    "late_record_report": LATE_RECORD_REPORT_SQL,
    "dedupe_stream_records": DEDUPE_STREAM_RECORDS_SQL,
    "windowed_cycles": WINDOWED_CYCLES_SQL,
    "live_slow_cycle_alarms": LIVE_SLOW_CYCLE_ALARMS_SQL,
    "live_cycle_durations": LIVE_CYCLE_DURATIONS_SQL,
    "stream_to_archive": STREAM_TO_ARCHIVE_SQL,
    "format_samples": FORMAT_SAMPLES_SQL,
    "rewrite_archive_batch": REWRITE_ARCHIVE_BATCH_SQL,
    "log_file_quality": LOG_FILE_QUALITY_SQL,
    "path_conf_mismatch": PATH_CONF_MISMATCH_SQL,
    "duration_histogram": DURATION_HISTOGRAM_SQL,
    "x_histogram": X_HISTOGRAM_SQL,
    "conf_duration_histograms": CONF_DURATION_HISTOGRAMS_SQL,
    "spectrogram": SPECTROGRAM_SQL,
    "run_spectrogram": RUN_SPECTROGRAM_SQL,
    "dominant_frequency": DOMINANT_FREQUENCY_SQL,
    "cycle_periods": CYCLE_PERIODS_SQL,
    "live_sampling_rate": LIVE_SAMPLING_RATE_SQL,
    "threshold_backtest": THRESHOLD_BACKTEST_SQL,
    "drive_response": DRIVE_RESPONSE_SQL,
    "conf_cycle_shape": CONF_CYCLE_SHAPE_SQL,
    "publish_live_alarms": PUBLISH_LIVE_ALARMS_SQL,
    "live_publish_readings": PUBLISH_RAW_READINGS_SQL,
    "live_rig_outages": LIVE_RIG_OUTAGES_SQL,
    "slow_cycle_causes": SLOW_CYCLE_CAUSES_SQL,
    "cycle_shape_alarms": CYCLE_SHAPE_ALARMS_SQL,
    "order_tracking": ORDER_TRACKING_SQL,
}
