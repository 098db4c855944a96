"""Remove long duplicate byte strings from a corpus using merged Burrows-Wheeler transforms (BWT).

A window is a substring of the minimum match length. Identical windows share an anchor (a minimizer): the
lowest-hashing substring of three quarters of the window length. Spark can therefore partition the corpus into
bounded buckets that co-locate all occurrences of a window, and skip windows whose anchor occurs only once:

1. Split texts into segments, which are runs of consecutive windows that share an anchor.
2. Assign the segments of a repeated anchor to the bucket of its first occurrence. Adjacent segments of a
   duplicated passage are then shuffled together as one region.
3. In each task, compute the BWT of each shard of its buckets' regions, merge the transforms, and derive the
   repeated intervals from the common prefixes.

An anchor with too many segments for one task is a hot anchor. Its segments are processed recursively as separate
texts, with longer anchors. Identical segments, which a common passage produces, are deduplicated immediately, and
the longer anchors separate the rest. The recursion ends at the latest when a segment is a single window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.arrays import (
    ODD_MULTIPLIER,
    iter_chunks,
    mix64,
    concat_ranges,
    mark_run_starts,
    text_bytes,
)
from formcast.llm.bwt import find_repeated_runs
from formcast.llm.tables import (
    count_by_digest,
    text_digest,
    with_digest,
    salted_join_by_counts,
    deduplicate_by_digest,
    materialize_parquet,
    tidy,
)
from formcast.operators.lookup import Lookup
from formcast.session import get_shuffle_partitions

# (max segments per anchor, range in bytes): anchors share a bucket if they first occur in the same byte range.
# Frequent anchors use shorter ranges, which caps a bucket at 1-2 MB. Anchors above the last tier are hot.
BUCKET_STRETCHES = ((16, 2**14), (256, 2**11), (2048, 2**8))

_BYTES_PER_MERGE = 2**19
_SCAN_BYTES = 2**17
# The slack (window length minus anchor length) shrinks by this factor at each recursion level.
_SLACK_DIVISOR = 16

# A run is `count` consecutive windows, starting at byte offset `first` of the text identified by `digest`.
_RUNS_SCHEMA = "digest binary, first long, count long"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once in the corpus.

    Texts are read as UTF-8 bytes. All occurrences are removed, including overlapping ones within a document.
    Matches never cross document boundaries.

    Returns doc_id, n_bytes, removed (the maximal removed spans, as zero-based start and end byte offsets) and kept
    (the remaining bytes, which may end mid-character) for every (doc_id, text) row. Null text is treated as
    empty, and texts are never truncated. Duplicate rows match each other, so all their text is removed unless it
    is shorter than `min_bytes`. Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    hashed_docs = with_digest(docs, "doc_id").withColumn(
        "text", F.col("text").cast("binary")
    )
    eligible_texts = hashed_docs.filter(F.length("text") >= min_bytes).select(
        "digest", "text"
    )
    runs = _find_repeated_windows(eligible_texts, min_bytes, slack=min_bytes // 4)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
    schema += "removed array<struct<start: long, end: long>>, kept binary"
    docs_with_runs = (
        Lookup(runs)
        .attach(hashed_docs, ["digest"], "left")
        .select("doc_id", "text", "runs")
    )
    return docs_with_runs.mapInArrow(
        lambda batches: _remove_runs(batches, min_bytes), schema
    )


def _find_repeated_windows(texts: DataFrame, min_bytes: int, slack: int) -> DataFrame:
    """Return the sorted `runs` of repeated windows per digest. Anchors are `slack` bytes shorter than windows."""
    duplicate_counts = materialize_parquet(
        count_by_digest(texts).filter("n_copies > 1")
    )
    regions = _find_candidate_regions(
        deduplicate_by_digest(texts, duplicate_counts), min_bytes, slack
    )
    runs = _find_runs_in_buckets(regions.filter("bucket IS NOT NULL"), min_bytes)
    runs = runs.unionByName(
        duplicate_counts.select(
            "digest", F.lit(0).alias("first"), F.lit(2**31).alias("count")
        )
    )

    hot_regions = regions.filter("bucket IS NULL")
    if not hot_regions.isEmpty():
        runs = runs.unionByName(_find_hot_anchor_runs(hot_regions, min_bytes, slack))
    return runs.groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct("first", "count"))).alias("runs")
    )


def _find_hot_anchor_runs(regions: DataFrame, min_bytes: int, slack: int) -> DataFrame:
    """Return duplicate segments as whole runs, and find runs in the rest by recursing on all distinct segments.

    Each task deduplicates locally first, so even a segment shared by a third of the texts produces few rows.
    """
    columns = ["digest", "first", "count"]
    schema = f"{_RUNS_SCHEMA}, text binary, n_copies long"
    segments = materialize_parquet(
        regions.mapInArrow(
            lambda batches: _deduplicate_segments(batches, min_bytes, slack), schema
        )
    )
    distinct = segments.filter("text IS NOT NULL").groupBy(
        text_digest(F.col("text")).alias("piece")
    )
    distinct = materialize_parquet(
        distinct.agg(
            F.sum("n_copies").alias("n"),
            F.first(F.struct(*columns, "text")).alias("one"),
        )
    )
    segment_runs = _find_repeated_windows(
        distinct.selectExpr("piece AS digest", "one.text"),
        min_bytes,
        slack // _SLACK_DIVISOR,
    )
    singletons = distinct.filter("n = 1").select("piece", "one.*")
    segment_runs = segment_runs.toDF("piece", "runs")
    singleton_runs = singletons.selectExpr("piece", "digest", "first AS start").join(
        segment_runs.hint("merge"), "piece"
    )
    singleton_runs = singleton_runs.select("*", F.inline("runs")).selectExpr(
        "digest", "start + first AS first", "count"
    )
    return (
        segments.select(*columns)
        .exceptAll(singletons.select(*columns))
        .unionByName(singleton_runs)
    )


def _deduplicate_segments(
    regions: Iterable[pa.RecordBatch], min_bytes: int, slack: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct segments with their text and occurrence count, and duplicates as runs only."""
    for chunk in iter_chunks(regions):
        texts = chunk["text"].to_pylist()
        segment_counts = Counter()
        first_occurrences = []
        runs = []
        indexed_batch = pa.record_batch(
            {"digest": np.arange(len(texts)), "text": chunk["text"]}
        )
        for segments in _split_into_segments([indexed_batch], min_bytes, slack):
            for row, start, count in zip(
                *[column.to_numpy().tolist() for column in segments.columns[:3]]
            ):
                segment = texts[row][start : start + count + min_bytes - 1]
                segment_counts[segment] += 1
                if segment_counts[segment] == 1:
                    first_occurrences.append([row, start, count])
                elif runs and (runs[-1][0], runs[-1][1] + runs[-1][2]) == (row, start):
                    runs[-1][2] += count
                else:
                    runs.append([row, start, count])
        (row_indices, starts, counts), nulls = np.array(first_occurrences + runs).T, [
            None
        ] * len(runs)
        yield pa.record_batch(
            {
                "digest": chunk["digest"].take(row_indices),
                "first": chunk["first"].to_numpy()[row_indices] + starts,
                "count": counts,
                "text": pa.array([*segment_counts, *nulls], pa.binary()),
                "n_copies": pa.array([*segment_counts.values(), *nulls], pa.int64()),
            }
        )


@tidy
def _find_candidate_regions(texts: DataFrame, min_bytes: int, slack: int) -> DataFrame:
    """Return (bucket, digest, first, text) for each run of windows that may be repeated.

    Each window belongs to at most one region. Regions of hot anchors have a null bucket.
    """
    schema = f"{_RUNS_SCHEMA}, anchor long"
    segments = materialize_parquet(
        texts.mapInArrow(
            lambda batches: _split_into_segments(batches, min_bytes, slack), schema
        )
    )
    position = F.shiftright(F.xxhash64("digest"), 2) + F.col("first")
    anchors = segments.groupBy("anchor").agg(
        F.count("*").alias("n_rows"), F.min(position).alias("first_place")
    )
    segments = salted_join_by_counts(
        segments,
        materialize_parquet(anchors.filter("n_rows > 1")),
        "anchor",
        F.xxhash64("digest", "first"),
    )

    bucket_exprs = [
        F.when(
            F.col("n_rows") <= max_segments,
            F.xxhash64(F.lit(max_segments), F.expr(f"first_place DIV {range_bytes}")),
        )
        for max_segments, range_bytes in BUCKET_STRETCHES
    ]
    segments = segments.select(
        "digest", "first", "count", F.coalesce(*bucket_exprs).alias("bucket")
    )
    # Gaps and islands: within a text and bucket, adjacent segments have the same number of skipped windows before them.
    running_count = F.sum("count").over(
        Window.partitionBy("digest", "bucket").orderBy("first")
    )
    segments = segments.repartition("digest").withColumn(
        "skipped", F.col("first") + F.col("count") - running_count
    )
    runs = segments.groupBy(
        "digest", "bucket", "skipped", F.expr(f"first DIV {_SCAN_BYTES}")
    )
    runs = runs.agg(F.min("first").alias("first"), F.sum("count").alias("count"))
    runs = runs.groupBy("digest").agg(
        F.collect_list(F.struct("bucket", "first", "count")).alias("runs")
    )

    regions = (
        Lookup(materialize_parquet(runs))
        .attach(texts, ["digest"])
        .select("digest", "text", F.inline("runs"))
    )
    text = F.substring(
        "text",
        (F.col("first") + 1).cast("int"),
        (F.col("count") + min_bytes - 1).cast("int"),
    )
    return regions.select("bucket", "digest", "first", text.alias("text"))


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], min_bytes: int, slack: int
) -> Iterator[pa.RecordBatch]:
    """Split texts of at least `min_bytes` into runs of windows whose lowest-hashing anchor is at the same position."""
    anchor_bytes = min_bytes - slack
    n_candidates = slack + 1
    for chunk in iter_chunks(batches, n_bytes=_SCAN_BYTES):
        data, offsets = text_bytes(chunk["text"])
        hashes = _compute_rolling_hashes(data, anchor_bytes)
        minimizers = (hashes & np.uint64(2**64 - 2**32)) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        is_start = mark_run_starts(minimizers)
        is_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        counts = (
            np.minimum(
                np.append(starts[1:], len(minimizers)),
                offsets[row_indices + 1] - min_bytes + 1,
            )
            - starts
        )
        starts = starts[counts > 0]
        row_indices = row_indices[counts > 0]
        counts = counts[counts > 0]
        anchors = hashes[minimizers[starts].astype(np.uint32)].view(np.int64)
        runs = {
            "digest": chunk["digest"].take(row_indices),
            "first": starts - offsets[row_indices],
            "count": counts,
        }
        yield pa.record_batch({**runs, "anchor": anchors})


def _compute_rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes at each offset by combining the hashes of two shorter, overlapping substrings."""
    if length < 8:
        hashes, width = data.astype(np.uint64), 1
    else:
        hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        width = 8
    hashes = mix64(hashes)
    while width < length:
        step = min(width, length - width)
        hashes = (hashes[:-step] * ODD_MULTIPLIER) ^ hashes[step:]
        width = width + step
    return mix64(hashes)


def _find_runs_in_buckets(regions: DataFrame, min_bytes: int) -> DataFrame:
    """Return the runs of windows that are repeated within their bucket."""

    def find_runs(batches):
        for batch in _rebatch_by_bucket(batches):
            encoded = batch["text"].dictionary_encode()
            string_ids, strings = (
                encoded.indices.to_numpy(),
                encoded.dictionary.to_pylist(),
            )
            # Two copies of a region are enough to detect it as repeated.
            strings += [
                strings[string_id]
                for string_id in np.flatnonzero(np.bincount(string_ids) > 1)
            ]
            runs = find_repeated_runs(strings, min_bytes)
            run_string_ids, starts, counts = runs[:, np.argsort(runs[0], kind="stable")]
            run_offsets = np.searchsorted(run_string_ids, np.arange(len(strings) + 1))
            n_runs = np.diff(run_offsets)[string_ids]
            run_indices = concat_ranges(run_offsets[string_ids], n_runs)
            row_indices = np.repeat(np.arange(len(string_ids)), n_runs)
            starts = batch["first"].to_numpy()[row_indices] + starts[run_indices]
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(row_indices),
                    "first": starts,
                    "count": counts[run_indices],
                }
            )

    partitioned = regions.repartition(
        get_shuffle_partitions(regions.sparkSession), "bucket"
    )
    return partitioned.sortWithinPartitions("bucket", "first").mapInArrow(
        find_runs, _RUNS_SCHEMA
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket into batches of about `_BYTES_PER_MERGE`, without splitting any bucket."""
    buffered, n_bytes = [], 0
    for chunk in iter_chunks(batches, n_bytes=_BYTES_PER_MERGE // 4):
        if n_bytes >= _BYTES_PER_MERGE:
            bucket_end = np.searchsorted(
                chunk["bucket"].to_numpy(),
                buffered[-1]["bucket"][-1].as_py(),
                side="right",
            )
            if bucket_end < chunk.num_rows:
                yield pa.concat_batches([*buffered, chunk.slice(0, bucket_end)])
                buffered = []
                n_bytes = 0
                chunk = chunk.slice(bucket_end)
        buffered.append(chunk)
        n_bytes += pc.sum(pc.binary_length(chunk["text"])).as_py()
    if buffered:
        yield pa.concat_batches(buffered)


def _remove_runs(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for chunk in iter_chunks(batches):
        removed_spans, remaining_texts = [], []
        for text, runs in zip(chunk["text"].to_pylist(), chunk["runs"].to_pylist()):
            boundaries = [0]
            for run in runs or ():
                end = min(run["first"] + run["count"] + min_bytes - 1, len(text))
                if len(boundaries) > 1 and run["first"] <= boundaries[-1]:
                    boundaries[-1] = max(boundaries[-1], end)
                else:
                    boundaries += [run["first"], end]
            boundaries.append(len(text))
            removed_spans.append(list(zip(boundaries[1::2], boundaries[2::2])))
            remaining_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "removed": pa.array(removed_spans, span_list_type),
                "kept": pa.array(remaining_texts, chunk["text"].type),
            }
        )
