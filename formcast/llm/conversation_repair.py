"""Repair conversation structure at minimum cost, using a Viterbi search parallelized across chunks.

1. Each conversation's rows are sorted, labelled with their faults and split into chunks.
2. Backward costs are propagated across chunks by speculation and correction passes, which shuffle no text.
3. Those costs determine each chunk's edits for every possible start state. The start states are then
   propagated forwards in the same way.
4. Each chunk is traced independently, from its start state and the cost vector at its end.

Both boundaries of a single-chunk conversation are known up front, so it needs no propagation passes.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formcast.llm import turn_edits
from formcast.llm.arrays import concat_ranges
from formcast.llm.chunk_chains import propagate_chunk_states
from formcast.llm.tables import text_digest, materialize_parquet, tidy, text_or_empty
from formcast.llm.turn_edits import (
    AFTER_ASSISTANT,
    DELETE,
    END_VECTOR_INDEX,
    INSERT,
    KEEP,
    START,
    STATES,
)
from formcast.operators.lookup import Lookup
from formcast.operators.ordering import with_row_numbers

CHUNK_ROWS = 256

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
# Allowed (previous, next) pairs of role initials.
VALID_ROLE_TRANSITIONS = frozenset({("s", "u"), ("u", "a"), ("a", "u")})

_SORT_COLUMNS = ("turn", "role", "text")
_ROW_COLUMNS = ("conv_id", "position", "turn", "role", "text", "fault")
_TRACE_SCHEMA = "position long, turn long, role string, text string, fault string, step int, edit string, cost int, new_role string"
_REPORT_SCHEMA = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
    " repaired_sha256 string"
)
_REPORT_BATCH_SIZE = 4096


def compute_repair_edits(turns: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Compute the minimum-cost edits that make each conversation of (conv_id, turn, role, text) rows well formed.

    Each row is labelled with the first fault that applies: blank, duplicate (same role and text as an earlier
    row) or truncated (does not end in one of `.!?`). Blank and duplicate rows are always deleted. `turn_edits`
    defines the target structure and the edit costs. Ties between repairs are broken by the alphabetical order
    of their edit initials, regardless of `chunk_rows`.

    Returns one row per edit, with the sequence given by (position, step). The columns are conv_id; position, the
    one-based row number within the conversation; step; edit, the initial of the edit type; cost; the turn,
    old_role and fault of the input row, null for an insertion; and the resulting role and text, null for a deletion.

    Input rows are sorted by turn, role and text, with nulls first. Null text is blank, a null role is treated as
    unknown, and rows with a null conv_id form one conversation. Repeated rows count as duplicates. Texts and
    conversations may have any length. Extra columns are ignored regardless of their names, and empty input
    returns no rows.
    """
    if chunk_rows < 1:
        raise ValueError("a chunk needs a row")
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        text_or_empty().alias("text"),
    )
    rows = rows.withColumn("chain", F.struct("conv_id"))
    row_counts = rows.groupBy("conv_id").count()
    long_conv_ids = Lookup(
        row_counts.where(F.col("count") > chunk_rows).select(
            F.struct("conv_id").alias("chain")
        )
    )
    if long_conv_ids.table.isEmpty():
        return _trace_edits(_chunk_short_conversations(rows))
    single_chunk_rows = _chunk_short_conversations(
        long_conv_ids.attach(rows, ["chain"], "left_anti")
    )
    multi_chunk_rows = _chunk_long_conversations(
        long_conv_ids.attach(rows, ["chain"]), chunk_rows
    )
    return _trace_edits(single_chunk_rows).unionByName(
        _trace_edits(multi_chunk_rows.repartition("conv_id", "chunk"))
    )


def apply_repair_edits(edits: DataFrame) -> DataFrame:
    """Apply the edits from `compute_repair_edits`, returning conv_id, turn (zero-based), role and text."""
    remaining = edits.where(F.col("edit") != DELETE)
    remaining = remaining.select(
        F.struct("conv_id").alias("chain"), "position", "step", "role", "text"
    )
    numbered = with_row_numbers(remaining, ["chain"], ["position", "step"])
    return numbered.select(
        "chain.conv_id", (F.col("row_no") - 1).alias("turn"), "role", "text"
    )


def build_repair_report(
    edits: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Summarize `compute_repair_edits` output, with one row per conv_id in `edits` or `conversations`.

    The columns are conv_id; gaps, the count of turn numbers missing between the minimum and maximum; a count per
    fault type; illegal, the count of invalid role transitions between adjacent rows; cost; audit, the concatenated
    edit initials; and repaired_sha256, the hash of the repaired `role:text` lines. A conversation with no rows has
    zero counts and cost, an empty audit and the hash of the empty string.

    SHA-256 cannot be computed in parallel, so a single task streams each conversation and buffers only its audit.
    """
    schema = StructType(
        [edits.schema["conv_id"], *StructType.fromDDL(_REPORT_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    columns = ("conv_id", "edit", "cost", "turn", "old_role", "fault", "role", "text")

    def summarize_partition(batches):
        rows = (
            row
            for batch in batches
            for row in zip(*[_column_to_list(batch[name]) for name in columns])
        )
        reports = (
            (conv_id, *_summarize_edits(conv_edits))
            for conv_id, conv_edits in groupby(rows, key=itemgetter(0))
        )
        while report_batch := list(islice(reports, _REPORT_BATCH_SIZE)):
            yield pa.record_batch(
                list(map(list, zip(*report_batch))), schema=arrow_schema
            )

    if conversations is not None:
        edits = edits.unionByName(
            conversations.select("conv_id").distinct(), allowMissingColumns=True
        )
    sorted_edits = edits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position", "step"
    )
    return sorted_edits.select(*columns).mapInArrow(summarize_partition, schema)


def _with_symbols(rows: DataFrame, is_duplicate: Column) -> DataFrame:
    """Add each row's `fault` and the `symbol` that encodes the row in the Viterbi trellis."""
    last_char, fault = F.col("ending"), F.col("fault")
    first_fault = (
        F.when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*SENTENCE_ENDS), TRUNCATED)
    )
    role_position = F.array_position(
        F.lit(list(turn_edits.ROLE_INITIALS)), F.substring("role", 1, 1)
    ).cast("int")
    role = F.when(role_position > 0, role_position - 1).otherwise(turn_edits.OTHER_ROLE)
    symbol = F.when(fault.isNull(), role).when(
        fault == TRUNCATED, role + turn_edits.TRUNCATED
    )
    rows = rows.withColumn(
        "ending", F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    )
    return rows.withColumn("fault", first_fault).withColumn(
        "symbol", symbol.otherwise(turn_edits.UNUSABLE)
    )


def _chunk_short_conversations(rows: DataFrame) -> DataFrame:
    """Prepare single-chunk conversations for tracing, with the start state and end cost vector as boundaries."""
    turn_window = Window.partitionBy("conv_id").orderBy(*_SORT_COLUMNS, "is_repeat")
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn(
        "is_repeat", F.row_number().over(duplicate_window) > 1
    )
    is_last = F.lead("is_repeat").over(turn_window).isNull()
    position_columns = {
        "position": F.row_number().over(turn_window).cast("long"),
        "closes": is_last,
    }
    boundary_columns = {
        "ends_chunk": F.col("closes"),
        "state": F.lit(START),
        "vector": F.lit(END_VECTOR_INDEX),
    }
    return _with_symbols(
        rows.withColumns(position_columns), F.col("is_repeat")
    ).withColumns(boundary_columns)


@tidy
def _chunk_long_conversations(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Split long conversations into chunks and add their boundaries, without sending a whole conversation to one task."""
    numbered = with_row_numbers(rows, ["chain"], _SORT_COLUMNS).withColumnRenamed(
        "row_no", "position"
    )
    numbered = materialize_parquet(
        numbered.withColumn("content", text_digest(F.to_json(F.struct("role", "text"))))
    )
    occurrences = numbered.groupBy("chain", "content").agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )
    annotated = Lookup(occurrences.where("n > 1").drop("n")).attach(
        numbered, ["chain", "content"], "left", ["position"]
    )
    position = F.col("position")
    is_last = F.col("position") == F.col("n_rows")
    annotated = _with_symbols(annotated, position > F.col("first")).select(
        *_ROW_COLUMNS,
        "symbol",
        "chain",
        F.expr(f"(position - 1) div {chunk_rows}").alias("chunk"),
        F.expr(f"(n_rows - 1) div {chunk_rows}").alias("last_chunk"),
        is_last.alias("closes"),
        (is_last | (position % chunk_rows == 0)).alias("ends_chunk"),
    )
    reversed_symbols = F.sort_array(
        F.collect_list(F.struct("position", "symbol")), asc=False
    )["symbol"]
    chunks = annotated.groupBy("chain", "chunk", "last_chunk").agg(
        reversed_symbols.alias("backwards")
    )
    return annotated.join(
        _compute_chunk_boundaries(chunks).hint("merge"), ["chain", "chunk"]
    ).drop("chain", "last_chunk")


def _compute_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's start `state` and end cost `vector` from the reversed symbols in `backwards`."""
    previous_vector = _build_array_literal(turn_edits.PREVIOUS_VECTOR_INDEX)
    next_state = _build_array_literal(
        [
            [[edits[-1].state for edits in row] for row in rows]
            for rows in turn_edits.OPTIMAL_EDITS
        ]
    )

    def run_backward_pass(vector: Column) -> Column:
        return F.aggregate(
            "backwards", vector, lambda acc, symbol: previous_vector[acc][symbol]
        )

    def prepend_symbol(suffix: Column, symbol: Column) -> Column:
        exit_states = F.transform(
            next_state[suffix["vector"]][symbol], lambda state: suffix["exits"][state]
        )
        return F.struct(
            previous_vector[suffix["vector"]][symbol].alias("vector"),
            exit_states.alias("exits"),
        )

    backward_chunks = chunks.withColumn("link", F.col("last_chunk") - F.col("chunk"))
    chunk_costs = propagate_chunk_states(
        backward_chunks,
        run_backward_pass,
        first=END_VECTOR_INDEX,
        guess=END_VECTOR_INDEX,
        n_values=len(turn_edits.COST_VECTORS),
    )
    empty_suffix = F.struct(
        F.col("entering").alias("vector"),
        _build_array_literal(list(STATES)).alias("exits"),
    )
    exit_states = F.aggregate("backwards", empty_suffix, prepend_symbol)["exits"].alias(
        "exits"
    )
    forward_chunks = chunk_costs.select(
        "chain",
        F.col("chunk").alias("link"),
        F.col("entering").alias("vector"),
        exit_states,
    )
    chunk_states = propagate_chunk_states(
        forward_chunks,
        lambda state: F.col("exits")[state],
        START,
        AFTER_ASSISTANT,
        len(STATES),
    )
    return chunk_states.select(
        "chain",
        F.col("link").alias("chunk"),
        F.col("entering").alias("state"),
        "vector",
    )


def _build_array_literal(values: list) -> Column:
    """Build an array literal from nested lists of integers with a single JVM call."""
    return F.expr(repr(values).replace("[", "array(").replace("]", ")"))


def _trace_edits(rows: DataFrame) -> DataFrame:
    """Compute the edits for chunked rows. Each chunk must be entirely within one partition."""
    schema = StructType(
        [rows.schema["conv_id"], *StructType.fromDDL(_TRACE_SCHEMA)]
    ).toNullable()
    rows = rows.select(
        *_ROW_COLUMNS, "symbol", "state", "vector", "ends_chunk", "closes"
    )
    edits = rows.sortWithinPartitions("conv_id", "position").mapInArrow(
        _trace_chunks, schema
    )
    edit = F.col("edit")
    return edits.select(
        "conv_id",
        "position",
        "step",
        "edit",
        "cost",
        F.when(edit != INSERT, F.col("turn")).alias("turn"),
        F.when(edit != INSERT, F.col("role")).alias("old_role"),
        F.when(edit != INSERT, F.col("fault")).alias("fault"),
        F.when(edit == KEEP, F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.when(edit == INSERT, "").when(edit != DELETE, F.col("text")).alias("text"),
    )


def _trace_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, chunk_ends in _rebatch_by_chunk(batches):
        symbols, edit_scripts = _column_to_list(rows["symbol"]), []
        boundaries = [
            _column_to_list(rows[name].take(chunk_ends - 1))
            for name in ("state", "vector", "closes")
        ]
        for end, *boundary in zip(chunk_ends.tolist(), *boundaries):
            edit_scripts += turn_edits.trace_edits(
                symbols[len(edit_scripts) : end], *boundary
            )
        edits, n_edits = [edit for script in edit_scripts for edit in script], np.array(
            list(map(len, edit_scripts))
        )
        exploded_rows = rows.select(_ROW_COLUMNS).take(
            np.repeat(np.arange(len(edit_scripts)), n_edits)
        )
        yield pa.record_batch(
            dict(zip(_ROW_COLUMNS, exploded_rows.columns))
            | {
                "step": concat_ranges(np.zeros_like(n_edits), n_edits).astype(np.int32),
                "edit": pa.array([edit.initial for edit in edits], pa.string()),
                "cost": pa.array([edit.cost for edit in edits], pa.int32()),
                "new_role": pa.array([edit.new_role for edit in edits], pa.string()),
            }
        )


def _rebatch_by_chunk(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no chunk spans batches, yielding each batch with the end offsets of its chunks."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        chunk_ends = (
            np.flatnonzero(rows["ends_chunk"].to_numpy(zero_copy_only=False)) + 1
        )
        last_chunk_end = chunk_ends.max(initial=0)
        pending = [rows.slice(last_chunk_end)]
        if last_chunk_end:
            yield rows.slice(0, last_chunk_end), chunk_ends


def _column_to_list(column: pa.Array) -> list:
    """Convert a column to a list, via NumPy where safe: it is much faster, but turns numeric nulls into NaN."""
    is_numpy_safe = pa.types.is_string(column.type) or (
        pa.types.is_integer(column.type) and not column.null_count
    )
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if is_numpy_safe
        else column.to_pylist()
    )


def _summarize_edits(edits: Iterable[tuple]) -> tuple:
    digest = hashlib.sha256()
    audit = bytearray()
    fault_counts = Counter()
    separator = ""
    gaps = invalid_transitions = total_cost = 0
    prev_turn = prev_initial = None
    for _, edit, cost, turn, old_role, fault, role, text in edits:
        if edit is None:
            continue
        audit += edit.encode()
        total_cost += cost
        if edit != DELETE:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        if edit != INSERT:
            initial = (old_role or "")[:1]
            invalid_transitions += (
                prev_initial is not None
                and (prev_initial, initial) not in VALID_ROLE_TRANSITIONS
            )
            gaps += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            fault_counts[fault] += 1
            prev_turn, prev_initial = turn, initial
    return (
        gaps,
        *[fault_counts[name] for name in FAULTS],
        invalid_transitions,
        total_cost,
        audit.decode(),
        digest.hexdigest(),
    )
