"""Split CSV files into records in parallel, with support for multiline quoted fields.

Spark's `multiLine` mode reads a whole file in one task, and a single unclosed quote corrupts the
records after it. This module instead reads each input split as lines. It computes the quote state
transition of each line, and of each split, for both possible start states: inside or outside a
quoted field. Chaining the split transitions then gives each split's actual start state.

Only lines of multiline records are shuffled. They are concatenated, with no limit on line count,
if the quote is closed properly. Otherwise each line remains a separate record, so a truncated
record is rejected without affecting the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv import QUOTED_TEXT_PATTERN, Dialect
from tillhouse.operators.control import broadcast_if_small
from tillhouse.operators.rows import last_of
from tillhouse.sources.quotes import QUOTE_STATE_SCHEMA, follow_quotes
from tillhouse.storage.scratch import Scratch

SPLIT_KEYS = ["file_id", "part", "block"]


def _with_quote_transitions(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Add `from_outside` and `from_inside`: whether each line ends inside quotes given that start state.

    `fits` marks lines that can continue an open quoted field. Any other line starts a new record.
    """
    field = dialect.field_pattern
    separator = dialect.separator_pattern
    open_record = dialect.open_record_pattern
    line = F.col("line")
    has_quote = line.contains('"')
    flagged = lines.withColumns(
        {
            "opens": has_quote & line.rlike(rf"\A{open_record}\z"),
            "stays": ~has_quote
            | line.rlike(rf'\A{QUOTED_TEXT_PATTERN}(?:"{separator}{open_record})?\z'),
            "closes": has_quote
            & line.rlike(rf'\A{QUOTED_TEXT_PATTERN}"(?:{separator}{field})*+\r?\z'),
        }
    )
    return flagged.selectExpr(
        *lines.columns,
        "opens AS from_outside",
        "stays OR (opens AND NOT closes) AS from_inside",
        "stays OR closes AS fits",
    )


def _scan_splits(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Number the lines in each split and track the quote state for both possible start states.

    Only the flags are serialized to and from Python. The text stays in the JVM.

    Few lines have `ends_split` or `closes_earlier` set, so filtering on them skips most Parquet pages.
    """
    flags = F.struct(
        F.xxhash64(*SPLIT_KEYS).alias("split"), "from_outside", "from_inside", "fits"
    )
    quote_state_udf = F.arrow_udf(follow_quotes, QUOTE_STATE_SCHEMA)
    with_quote_state = _with_quote_transitions(lines, dialect).withColumn(
        "followed", quote_state_udf(flags)
    )
    return with_quote_state.select(
        *SPLIT_KEYS, F.col("line").cast("binary"), "followed.*"
    )


def _resolve_split_start_states(scanned: DataFrame) -> DataFrame:
    """Return each split's initial quote state, its line offset and the start line of any open record.

    Like a line, a split preserves, toggles or resets the state. Each window partition has only one row per split.
    """
    state_columns = [
        "line_no",
        "open_if_outside",
        "start_if_outside",
        "open_if_inside",
        "start_if_inside",
    ]
    last_lines = (
        scanned.filter("ends_split")
        .groupBy(*SPLIT_KEYS)
        .agg(*last_of(state_columns, "line_no"))
    )
    file_window = Window.partitionBy("file_id").orderBy("part", "block")
    prior_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    with_offsets = last_lines.withColumns(
        {
            "lines_before": F.coalesce(F.sum("line_no").over(prior_splits), F.lit(0)),
            "flipped": F.expr("count_if(open_if_outside AND NOT open_if_inside)").over(
                prior_splits
            )
            % 2
            == 1,
        }
    )
    reset_state = F.expr(
        "IF(open_if_outside = open_if_inside, open_if_inside != flipped, NULL)"
    )
    last_reset_state = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(prior_splits), F.lit(False)
    )
    start_states = with_offsets.withColumn(
        "entered_inside", last_reset_state != F.col("flipped")
    )
    last_start = F.expr(
        "lines_before + nullif(IF(entered_inside, start_if_inside, start_if_outside), 0)"
    )
    open_since = F.max(last_start).over(prior_splits).alias("open_since")
    return start_states.select(
        *SPLIT_KEYS, "entered_inside", "lines_before", open_since
    )


def _strip_carriage_return(text: Column) -> Column:
    """Return a record as bytes, without the trailing carriage return of a CRLF line ending."""
    raw = text.cast("binary")
    return F.when(
        text.endswith("\r"), F.substring(raw, 1, F.length(raw) - 1)
    ).otherwise(raw)


def assemble_records(lines: DataFrame, dialect: Dialect, scratch: Scratch) -> DataFrame:
    """Assemble lines into records with `row_no` (the starting line number), `file_id` and `record_bytes`.

    `lines` must come directly from a scan, with the `SPLIT_KEYS` columns and `line` excluding its line feed.
    """
    scanned = scratch.materialize(_scan_splits(lines, dialect))
    start_in_split = "IF(entered_inside, start_if_inside, start_if_outside)"
    start_states = broadcast_if_small(
        scratch.materialize(_resolve_split_start_states(scanned))
    )
    resolved_lines = scanned.join(start_states, SPLIT_KEYS).selectExpr(
        "file_id",
        "string(line) AS line",
        "lines_before + line_no AS row_no",
        f"IF({start_in_split} = 0, open_since, lines_before + {start_in_split}) AS start",
        f"{start_in_split} < line_no AS continues",
        "IF(entered_inside, open_if_inside, open_if_outside) AS ends_inside",
        "open_if_inside OR open_if_outside OR least(start_if_inside, start_if_outside) < line_no AS may_span",
        "IF(entered_inside, closed_if_inside, closed_if_outside) AS closed_in_batch",
        "closes_earlier",
    )
    # `may_span` is independent of the split's start state, so it filters out most lines during the scan.
    fragments = resolved_lines.filter("may_span AND (continues OR ends_inside)")
    closing_lines = fragments.filter("closes_earlier AND NOT ends_inside")
    closed_starts = closing_lines.selectExpr(
        "file_id", "start", "start AS closed_start"
    )
    record_key = F.expr(
        "IF(closed_in_batch, start, coalesce(closed_start, row_no)) AS record"
    )
    ordered_lines = F.sort_array(F.collect_list(F.struct("row_no", "line")))["line"]
    multiline = (
        fragments.join(closed_starts, ["file_id", "start"], "left")
        .groupBy(record_key, "file_id")
        .agg(F.array_join(ordered_lines, "\n").alias("line"))
    )
    single_line = resolved_lines.filter("NOT (continues OR ends_inside)").select(
        "row_no", "file_id", "line"
    )
    record_bytes = _strip_carriage_return(F.col("line")).alias("record_bytes")
    return single_line.union(scratch.materialize(multiline)).select(
        "row_no", "file_id", record_bytes
    )
