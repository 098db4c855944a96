"""Parallelize a sequential computation across chunks by speculation (Maleki, Musuvathi and Mytkowicz, 2014).

Each chunk maps an input state to an output state, starting from a guessed input. A correction pass gives each
chunk its predecessor's output and recomputes the chunks whose input changed. The output of most chunks does not
depend on their input state, so a chain of any length usually converges in one or two passes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.tables import materialize_parquet
from formcast.operators.lookup import Lookup

MAX_CORRECTION_PASSES = 3

TransitionFn = Callable[[Column], Column]


def propagate_chunk_states(
    chunks: DataFrame, transition: TransitionFn, first: int, guess: int, n_values: int
) -> DataFrame:
    """Add an `entering` column with each chunk's input state, given that every chain starts in state `first`.

    States are integers in [0, n_values). The `chain` column identifies a chunk's chain and must not be null, and
    `link` is the chunk's zero-based index within it. `transition` computes a chunk's output state from its columns
    and its input state. In the worst case a chain would need one pass per chunk, so chains that have not converged
    after `MAX_CORRECTION_PASSES` are resolved by composing their transitions in a logarithmic number of passes.
    """
    initial_state = F.when(F.col("link") == 0, first).otherwise(guess)
    chunks = materialize_parquet(
        chunks.withColumns(
            {"entering": initial_state, "leaving": transition(initial_state)}
        )
    )
    for _ in range(MAX_CORRECTION_PASSES):
        chunks = materialize_parquet(_run_correction_pass(chunks, transition))
        if chunks.filter("has_moved").isEmpty():
            return chunks.drop("leaving", "has_moved")
    unconverged = Lookup(chunks.filter("has_moved").select("chain").distinct())
    composed = _run_correction_pass(
        _compose_transitions(
            unconverged.attach(chunks, ["chain"]), transition, first, n_values
        ),
        transition,
    )
    return materialize_parquet(
        unconverged.attach(chunks, ["chain"], "left_anti")
        .unionByName(composed)
        .drop("leaving", "has_moved")
    )


def _run_correction_pass(chunks: DataFrame, transition: TransitionFn) -> DataFrame:
    input_state = F.coalesce("earlier", "entering")
    output_state = F.when(input_state == F.col("entering"), F.col("leaving")).otherwise(
        transition(input_state)
    )
    updated = _join_preceding_chunk(chunks, "leaving", 1).withColumns(
        {"entering": input_state, "rerun": output_state}
    )
    updated = updated.withColumns(
        {"has_moved": F.col("rerun") != F.col("leaving"), "leaving": F.col("rerun")}
    )
    return updated.drop("earlier", "rerun")


def _compose_transitions(
    chunks: DataFrame, transition: TransitionFn, first: int, n_values: int
) -> DataFrame:
    """Compute exact `leaving` states by prefix scan. `outcomes` maps every state through a doubling span of chunks."""
    chunks = materialize_parquet(
        chunks.withColumn(
            "outcomes",
            F.transform(F.sequence(F.lit(0), F.lit(n_values - 1)), transition),
        )
    )
    (max_chunk_index,) = chunks.agg(F.max("link")).first()
    for level in range(max_chunk_index.bit_length()):
        composed = F.transform("earlier", lambda state: F.col("outcomes")[state])
        joined = _join_preceding_chunk(chunks, "outcomes", 2**level)
        chunks = materialize_parquet(
            joined.withColumn("outcomes", F.coalesce(composed, "outcomes")).drop(
                "earlier"
            )
        )
    return chunks.withColumn("leaving", F.col("outcomes")[first]).drop("outcomes")


def _join_preceding_chunk(chunks: DataFrame, column: str, offset: int) -> DataFrame:
    preceding = chunks.select(
        "chain", (F.col("link") + offset).alias("link"), F.col(column).alias("earlier")
    )
    return chunks.join(preceding.hint("merge"), ["chain", "link"], "left")
