"""Track CSV quote state across the lines of each input split, within the task that reads it.

A window function could do the same, but Spark would shuffle and sort all the text even though the
lines are already contiguous and ordered.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUOTE_STATE_SCHEMA = (
    "line_no bigint, ends_split boolean, closes_earlier boolean,"
    " open_if_outside boolean, start_if_outside bigint, closed_if_outside boolean,"
    " open_if_inside boolean, start_if_inside bigint, closed_if_inside boolean"
)


def _slice_at_split_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _track_quote_state(
    lines: pa.RecordBatch, line_nos: np.ndarray, is_open: bool, record_start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each line, whether it ends inside quotes and the line number where its record starts.

    Each line preserves the state, toggles it, or resets it to a fixed value. The current state is
    therefore the value at the last reset, inverted once for each toggle since.
    """
    from_outside = np.asarray(lines["from_outside"])
    from_inside = np.asarray(lines["from_inside"])
    toggled = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    ends_open = (
        np.where(last_reset >= 0, (from_outside ^ toggled)[last_reset], is_open)
        ^ toggled
    )
    is_continuation = np.append(is_open, ends_open[:-1]) & np.asarray(lines["fits"])
    return ends_open, np.maximum.accumulate(
        np.where(is_continuation, record_start, line_nos)
    )


def follow_quotes(flags: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute a `QUOTE_STATE_SCHEMA` struct per line, for a `split` starting outside or inside quotes.

    Lines are numbered from 1 within their split, and `ends_split` marks the last. A start of 0 means the
    record began in an earlier split. `closed_*` is true if the line's record closes within the same batch.
    Otherwise it either never closes, or ends in a later batch or split on a line marked `closes_earlier`.
    """
    batches = map(pa.RecordBatch.from_struct_array, flags)
    for _, split_batches in groupby(
        _slice_at_split_boundaries(batches), key=lambda batch: batch["split"][0]
    ):
        line_offset = 0
        states = {"if_outside": (False, 0), "if_inside": (True, 0)}
        for batch, next_batch in pairwise(chain(split_batches, [None])):
            line_nos = (
                np.arange(line_offset, line_offset + len(batch), dtype=np.int64) + 1
            )
            ends_split = (line_nos == line_nos[-1]) & (next_batch is None)
            columns = {
                "line_no": line_nos,
                "ends_split": ends_split,
                "closes_earlier": False,
            }
            for suffix, state in states.items():
                ends_open, record_starts = _track_quote_state(batch, line_nos, *state)
                states[suffix] = ends_open[-1], record_starts[-1]
                columns |= {
                    f"open_{suffix}": ends_open,
                    f"start_{suffix}": record_starts,
                }
                columns[f"closed_{suffix}"] = np.isin(
                    record_starts, record_starts[~ends_open]
                )
                columns["closes_earlier"] |= ~ends_open & (record_starts <= line_offset)
            line_offset += len(batch)
            yield pa.record_batch(columns).to_struct_array()
