"""Online cycle labelling of raw readings, carried across micro-batches.

The rig keeps three counters per recording: the last reading seen, whether it
was positive, and the cycle count.  Here they live in Spark's state store,
keyed by capture, and survive restarts through the query checkpoint.  Within a
micro-batch the readings of a capture arrive in several unordered chunks, so
they are concatenated and sorted by seq; readings whose seq is not above the
last one seen are dropped, so re-sent readings count once.  Bound the size of
a micro-batch with the source's ``maxOffsetsPerTrigger`` or
``maxFilesPerTrigger`` to bound the rows one capture brings to one call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rigscope.functions import rig

OUTPUT_SCHEMA = ("capture string, seq bigint, edge boolean, cycle bigint, "
                 "run bigint, conf bigint")
STATE_SCHEMA = "last_seq bigint, last_pos boolean, cycle bigint"


def label_chunk(pdf: pd.DataFrame, last_seq: int | None, last_pos: bool, cycle: int,
                cycles_per_run: int = rig.CYCLES_PER_RUN, n_confs: int = rig.N_CONFS,
                first_run: int = 0) -> tuple[pd.DataFrame, tuple[int | None, bool, int]]:
    """Label one capture's new readings given its carried counters.

    Returns the labelled rows and the counters to carry on.
    """
    pdf = pdf.sort_values("seq", kind="stable").drop_duplicates("seq")
    if last_seq is not None:
        pdf = pdf[pdf["seq"] > last_seq]
    if pdf.empty:
        return pdf.iloc[0:0], (last_seq, last_pos, cycle)
    x = pdf["x"].to_numpy(dtype=np.float64, na_value=np.nan)
    pos = (x >= 0) & ~np.isnan(x)
    prev = np.concatenate([[last_pos], pos[:-1]])
    edge = pos & ~prev
    cyc = cycle + np.cumsum(edge)
    k = cyc // cycles_per_run
    out = pd.DataFrame({
        "capture": pdf["capture"].to_numpy(),
        "seq": pdf["seq"].to_numpy(dtype=np.int64),
        "edge": edge,
        "cycle": cyc.astype(np.int64),
        "run": (k + first_run).astype(np.int64),
        "conf": (k % n_confs).astype(np.int64),
    })
    seqs = out["seq"].to_numpy()
    return out, (int(seqs[-1]), bool(pos[-1]), int(cyc[-1]))


def _labeller(cycles_per_run: int, n_confs: int, first_run: int):
    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
           ) -> Iterator[pd.DataFrame]:
        chunks = [p for p in pdfs if len(p)]
        if state.exists:
            last_seq, last_pos, cycle = state.get
        else:
            last_seq, last_pos, cycle = None, False, 0
        if not chunks:
            return
        pdf = pd.concat(chunks, ignore_index=True)
        out, carried = label_chunk(pdf, last_seq, bool(last_pos), int(cycle),
                                   cycles_per_run, n_confs, first_run)
        state.update(carried)
        if len(out):
            yield out
    return fn


def segment_stream(readings: DataFrame, cycles_per_run: int = rig.CYCLES_PER_RUN,
                   n_confs: int = rig.N_CONFS, first_run: int = 0) -> DataFrame:
    """Label a stream of readings (capture, seq, x, ...) with edge, cycle, run
    and conf, exactly as labelling each capture whole would."""
    return readings.select("capture", "seq", "x").groupBy("capture").applyInPandasWithState(
        _labeller(cycles_per_run, n_confs, first_run), OUTPUT_SCHEMA, STATE_SCHEMA,
        "append", GroupStateTimeout.NoTimeout)
