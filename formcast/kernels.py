"""NumPy kernels that run inside Spark tasks on groups of bounded size.

The module is pickled by value and imports nothing else from the package, so executors need only
NumPy, pandas and PyArrow.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit working arrays to a few megabytes regardless of the Arrow batch size.
HISTORY_BATCH_SIZE = 64
GAMES_AT_A_TIME = 1024
SUMS_PER_CHUNK = 8192

LOSS_SLOT = -1

# Binary columns that store each of a row's numbers in the narrowest lossless dtype. In the narrower columns,
# `_WIDER_TYPE_MARKER` is stored as a placeholder for that number.
PACKED_NUMBER_COLUMNS = {
    "_bytes": np.uint8,
    "_halves": np.float16,
    "_doubles": np.float64,
}
_WIDER_TYPE_MARKER = 255


def form_batches(
    histories: Iterable[pa.RecordBatch],
    frames: Sequence[int | None],
    wanted: Sequence[int],
    lag: int,
    last_only: bool,
) -> Iterator[pa.RecordBatch]:
    """Compute (season, week, team, form_means) rows from team-season histories.

    `wanted` holds indices into the means, which are ordered by metric and then by window frame.
    """
    for batch, owner, position, weeks, values in _flatten_histories(histories):
        selected = (
            np.flatnonzero(np.append(position[1:] == 0, True))
            if last_only
            else np.arange(len(position))
        )
        means = (
            _compute_all_frame_means(values, position, frames, lag)
            .take(selected, axis=0)
            .take(wanted, axis=1)
            .ravel()
        )
        offsets = np.arange(len(selected) + 1, dtype=np.int32) * len(wanted)
        yield pa.record_batch(
            {
                "season": batch.column("season").take(owner[selected]),
                "week": weeks.take(selected),
                "team": batch.column("team").take(owner[selected]),
                "form_means": pa.ListArray.from_arrays(
                    offsets, pa.array(means, from_pandas=True)
                ),
            }
        )


def first_of_key_batches(
    rows: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate within each batch, keeping the first row for each key."""
    for batch in rows:
        indexed = pa.table(
            {**{key: batch[key] for key in keys}, "_row": np.arange(len(batch))}
        )
        first_rows = indexed.group_by(list(keys), use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield batch.take(np.sort(first_rows["_row_min"].to_numpy()))


def narrow_numbers(lists: pa.Array) -> pa.Array:
    """Pack lists of doubles into structs of `PACKED_NUMBER_COLUMNS`, encoding null as NaN."""
    numbers = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = lists.value_lengths().to_numpy()
    return _pack_numbers(numbers, sizes)


def week_total_batches(
    histories: Iterable[pa.RecordBatch], n_metrics: int, frames: Sequence[int | None]
) -> Iterator[pa.RecordBatch]:
    """Compute (season, week, team, form_means) rows from team-season histories, storing each mean as a sum and count.

    Totals are laid out frame by frame, which compresses well because frames are identical early in a season.
    """
    for batch, owner, position, weeks, values in _flatten_histories(histories):
        terms = _compute_running_totals(
            values.reshape(len(position), n_metrics), position
        )
        totals = _compute_lagged_totals(
            np.arange(len(position)), position, frames, *terms
        )
        keys = {
            "season": batch["season"].take(owner),
            "week": weeks,
            "team": batch["team"].take(owner),
        }
        yield pa.record_batch(
            keys
            | {
                "form_means": _pack_numbers(
                    totals, np.full(len(position), totals[0].size)
                )
            }
        )


def means_of_totals(totals: pa.Array, frame_counts: pa.Array) -> pa.Array:
    """Compute means, ordered by metric, from the output of `week_total_batches`. A zero count gives a null mean."""
    non_null = pa.RecordBatch.from_struct_array(totals.drop_null())
    is_null = totals.is_null()
    n_means = _count_packed_numbers(non_null).max(initial=0) // 2
    n_frames = frame_counts.to_numpy().max(initial=1)
    sums, counts = (
        _unpack_numbers(non_null)
        .reshape(len(non_null), 2, n_frames, n_means // n_frames)
        .transpose(1, 0, 3, 2)
    )
    with np.errstate(invalid="ignore"):
        means = pa.array((sums / counts).ravel(), from_pandas=True)
    end_offsets = np.cumsum(~is_null.to_numpy(zero_copy_only=False)) * n_means
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, end_offsets), pa.int32()), means, mask=is_null
    )


def home_total_batches(
    seasons: Iterable[pa.RecordBatch], n_metrics: int, frames: Sequence[int | None]
) -> Iterator[pa.RecordBatch]:
    """Explode (history, games, travels) rows into rows of `game` and `PACKED_NUMBER_COLUMNS`, keeping other columns.

    Each game row packs the home team's `_compute_lagged_totals` for that week, or no values if the week is missing
    from its history. A team with `travels` set also gets a row with a null `game`, which packs each week of its
    history along with that week's metrics.
    """
    for batch, owner, position, weeks, values in _flatten_histories(seasons):
        weeks = _to_floats(weeks)
        values = values.reshape(len(position), n_metrics)
        teams = batch.drop_columns(["history", "games", "travels"])
        games = batch["games"].flatten()
        histories = teams.append_column("game", pa.nulls(len(teams), games.type))
        sizes = np.bincount(owner, minlength=len(teams)) * (1 + n_metrics)
        yield _append_packed_numbers(
            histories, np.column_stack([weeks, values]), sizes
        ).filter(batch["travels"])

        home_idx, _ = _get_list_positions(batch["games"].value_lengths().to_numpy())
        home_games = teams.take(home_idx).append_column("game", games)
        rows = _find_history_rows(games, home_idx, owner, weeks)
        terms = _compute_running_totals(values, position)
        for start in range(0, len(rows), GAMES_AT_A_TIME):
            chunk = rows[start : start + GAMES_AT_A_TIME]
            totals = _compute_lagged_totals(chunk[chunk >= 0], position, frames, *terms)
            yield _append_packed_numbers(
                home_games.slice(start, len(chunk)),
                totals,
                (chunk >= 0) * 2 * len(frames) * n_metrics,
            )


def form_difference_batches(
    arrivals: Iterable[pa.RecordBatch], outputs: Sequence[str], **layout
) -> Iterator[pa.RecordBatch]:
    """Append home minus away form to the games from `_compute_home_away_form`, replacing non-finite results with 0."""
    for games, (home, _), (away, _) in _compute_home_away_form(arrivals, **layout):
        with np.errstate(invalid="ignore", over="ignore"):
            diffs = (home - away).ravel()
        diffs[~np.isfinite(diffs)] = 0
        offsets = np.arange(len(games) + 1, dtype=np.int32) * home.shape[1]
        yield games.append_column(*outputs, pa.ListArray.from_arrays(offsets, diffs))


def side_form_batches(
    arrivals: Iterable[pa.RecordBatch], outputs: Sequence[str], **layout
) -> Iterator[pa.RecordBatch]:
    """Append home and away form columns to the games from `_compute_home_away_form`.

    A team's form is null if the game's week is missing from its history.
    """
    for games, *sides in _compute_home_away_form(arrivals, **layout):
        for output, (means, has_form) in zip(outputs, sides):
            offsets = pa.array(
                np.arange(len(games) + 1, dtype=np.int32) * means.shape[1]
            )
            values = pa.array(means.ravel(), from_pandas=True)
            games = games.append_column(
                output,
                pa.ListArray.from_arrays(offsets, values, mask=pa.array(~has_form)),
            )
        yield games


def newton_sum_batches(
    games: Iterable[pa.RecordBatch], models: Sequence[tuple]
) -> Iterator[pa.RecordBatch]:
    """Aggregate one partition's Newton-step statistics for logistic models, chunked into (piece, sums) rows.

    Each model is a tuple of (mask column, feature slots, feature scales, weights with the intercept last). Its
    statistics are the game count, win count, log loss, gradient and Hessian.
    """
    sums = [np.zeros(3 + len(weights) * (1 + len(weights))) for *_, weights in models]
    for input_batch in games:
        for start in range(0, len(input_batch), GAMES_AT_A_TIME):
            batch = input_batch.slice(start, GAMES_AT_A_TIME)
            features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            for total, (mask_col, slots, scales, weights) in zip(sums, models):
                mask = batch[mask_col].to_numpy(zero_copy_only=False)
                labels = batch["home_win"].to_numpy()[mask]
                design = np.ones((len(labels), len(weights)))
                np.divide(
                    (features if mask.all() else features[mask]).take(slots, 1),
                    scales,
                    out=design[:, :-1],
                )
                log_odds = design @ weights
                probs = (1 + np.tanh(log_odds / 2)) / 2
                total[:3] += (
                    len(labels),
                    np.sum(labels == 1),
                    np.sum(np.logaddexp(0, log_odds) - labels * log_odds),
                )
                total[3 : 3 + len(weights)] += (probs - labels) @ design
                design *= np.sqrt(probs * (1 - probs))[:, None]
                total[3 + len(weights) :] += (design.T @ design).ravel()
    flat = np.concatenate(sums)
    if flat.any():
        offsets = np.append(np.arange(0, len(flat), SUMS_PER_CHUNK), len(flat)).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "piece": np.arange(len(offsets) - 1),
                "sums": pa.ListArray.from_arrays(offsets, flat),
            }
        )


def weighted_sums(lists: pa.Array, weights: np.ndarray) -> pa.Array:
    """Return the dot product of each list with `weights`, summed left to right.

    The result is null if the list is null, has the wrong length or contains a null.
    """
    valid = (
        pc.equal(lists.value_lengths(), len(weights))
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    values = (lists if valid.all() else lists.filter(valid)).flatten()
    sums = np.zeros(len(lists))
    is_null = ~valid
    with np.errstate(invalid="ignore", over="ignore"):
        products = (
            values.to_numpy(zero_copy_only=False).reshape(-1, len(weights)) * weights
        )
        sums[valid] = np.cumsum(products, axis=1, out=products)[:, -1]
    if values.null_count:
        is_null[valid] = (
            values.is_null()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(weights))
            .any(axis=1)
        )
    return pa.array(sums, mask=is_null)


def gram_batches(
    games: Iterable[pa.RecordBatch], scales: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix of the scaled features, with the intercept last, as (cell, value) rows."""
    gram = np.ravel(
        sum(
            design.T @ design
            for design in (_build_design_matrix(batch, scales) for batch in games)
        )
    )
    yield pa.record_batch({"cell": np.arange(len(gram)), "value": gram.astype(float)})


def logistic_gradient_batches(
    games: Iterable[pa.RecordBatch], scales: np.ndarray, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield log-loss gradient terms as (season, team, slot, value) rows, from games with both teams' effects.

    Each term is keyed by either a team or a weight's slot. The loss itself is emitted under `LOSS_SLOT`.
    """
    sums, terms = np.zeros(len(weights) + 1), None
    for batch in games:
        design = _build_design_matrix(batch, scales)
        labels = batch["home_win"].to_numpy()
        log_odds = (
            design @ weights
            + batch["home_effect"].to_numpy()
            - batch["away_effect"].to_numpy()
        )
        errors = (1 + np.tanh(log_odds / 2)) / 2 - labels
        sums += np.append(
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds), errors @ design
        )
        keys = {
            "season": batch["season"],
            "team": batch["home_team"],
            "slot": pa.nulls(len(errors), pa.int64()),
        }
        yield (terms := pa.record_batch(keys | {"value": errors}))
        yield pa.record_batch(keys | {"team": batch["away_team"], "value": -errors})
    if terms is not None:
        nulls = [None] * len(sums)
        slots = np.append(LOSS_SLOT, np.arange(len(weights)))
        yield pa.record_batch([nulls, nulls, slots, sums], schema=terms.schema)


def forecast_error_batches(
    histories: Iterable[pa.RecordBatch], frames: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Sum the absolute errors of one-step-ahead rolling-mean forecasts over one partition."""
    n_pairs = total_error = 0
    for _, _, position, _, values in _flatten_histories(histories):
        errors = np.abs(
            [
                values - _compute_frame_means(values, position, n_back, lag=1)
                for n_back in frames
            ]
        )
        n_pairs = n_pairs + np.count_nonzero(~np.isnan(errors), axis=1)
        total_error = total_error + np.nansum(errors, axis=1)
    if np.ndim(n_pairs):
        frame, slot = np.indices(n_pairs.shape, dtype=np.int32)
        yield pa.record_batch(
            {
                "slot": slot.ravel(),
                "n_back": np.asarray(frames, dtype=np.int32)[frame.ravel()],
                "n_pairs": n_pairs.ravel(),
                "total_error": total_error.ravel(),
            }
        )


def _flatten_histories(histories: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield batches of histories with each flattened row's parent index, position in the season, week and metrics."""
    for input_batch in histories:
        for start in range(0, len(input_batch), HISTORY_BATCH_SIZE):
            batch = input_batch.slice(start, HISTORY_BATCH_SIZE)
            owner, position = _get_list_positions(
                batch.column("history").value_lengths().to_numpy()
            )
            rows = batch.column("history").flatten()
            weeks = rows.field("week")
            metrics = rows.field("metric_values")
            shape = (len(rows), -1 if len(rows) else 0)
            if pa.types.is_struct(metrics.type):
                values = _break_ties_by_value(
                    _unpack_numbers(pa.RecordBatch.from_struct_array(metrics)).reshape(
                        shape
                    ),
                    owner,
                    weeks,
                )
            else:
                values = metrics.flatten().to_numpy(zero_copy_only=False).reshape(shape)
            yield batch, owner, position, weeks, values


def _break_ties_by_value(
    values: np.ndarray, owner: np.ndarray, weeks: pa.Array
) -> np.ndarray:
    """Sort rows with the same team and week using Spark's array ordering, nulls first.

    This is needed because Spark sorts the output of `narrow_numbers` as bytes.
    """
    week_codes = weeks.dictionary_encode(null_encoding="encode").indices.to_numpy()
    is_group_start = np.append(True, (np.diff(owner) != 0) | (np.diff(week_codes) != 0))
    if is_group_start.all():
        return values
    return values[
        np.lexsort(
            [*np.nan_to_num(values, nan=-np.inf).T[::-1], np.cumsum(is_group_start)]
        )
    ]


def _get_list_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's parent list index and its position in that list."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) - (np.cumsum(lengths) - lengths)[owner]


def _compute_home_away_form(
    arrivals: Iterable[pa.RecordBatch],
    n_metrics: int,
    frames: Sequence[int | None],
    wanted: Sequence[int],
) -> Iterator[tuple]:
    """Yield games with the `_compute_form_means` results for the home and away teams.

    The input is `home_total_batches` rows, ordered so that games follow their away team's history row.
    `wanted` holds indices into the means, which are ordered by window frame and then by metric.
    """
    last_history = []
    for batch in arrivals:
        for start in range(0, len(batch), GAMES_AT_A_TIME):
            chunk = pa.concat_batches(
                [*last_history, batch.slice(start, GAMES_AT_A_TIME)]
            )
            is_game = chunk["game"].is_valid().to_numpy(zero_copy_only=False)
            histories = chunk.filter(pa.array(~is_game))
            game_rows = chunk.filter(pa.array(is_game))
            last_history = [histories.slice(len(histories) - 1)]

            owner, position = _get_list_positions(
                _count_packed_numbers(histories) // (1 + n_metrics)
            )
            weeks = _unpack_numbers(histories).reshape(-1, 1 + n_metrics)
            rows = _find_history_rows(
                game_rows["game"],
                np.cumsum(~is_game)[is_game] - 1,
                owner,
                weeks[:, 0].tolist(),
            )
            home = _unpack_numbers(game_rows).reshape(-1, 2, len(frames) * n_metrics)
            away = _compute_lagged_totals(
                rows[rows >= 0],
                position,
                frames,
                *_compute_running_totals(weeks[:, 1:], position),
            )
            games = pa.RecordBatch.from_struct_array(game_rows["game"])
            yield games, _compute_form_means(
                home, _count_packed_numbers(game_rows) > 0, wanted
            ), _compute_form_means(away, rows >= 0, wanted)


def _find_history_rows(
    games: pa.StructArray, teams: np.ndarray, owner: np.ndarray, weeks: Sequence[float]
) -> np.ndarray:
    """Look up each game's history row index by (team, week), returning -1 where there is no match."""
    row_by_key = {key: row for row, key in enumerate(zip(owner.tolist(), weeks))}
    return np.array(
        [
            row_by_key.get(key, -1)
            for key in zip(teams.tolist(), _to_floats(games.field("week")))
        ],
        dtype=int,
    )


def _compute_running_totals(
    values: np.ndarray, position: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's per-metric sum and count terms and their season-to-date totals. Both end with a zero row."""
    is_present = ~np.isnan(values)
    terms = np.zeros((len(values) + 1, 2, values.shape[1]))
    terms[:-1, 0], terms[:-1, 1] = np.where(is_present, values, 0.0), is_present
    running = terms.copy()
    with np.errstate(invalid="ignore", over="ignore"):
        for step in range(1, position.max(initial=0) + 1):
            rows = np.flatnonzero(position == step)
            running[rows] += running[rows - 1]
    return terms, running


def _compute_lagged_totals(
    rows: np.ndarray,
    position: np.ndarray,
    frames: Sequence[int | None],
    terms: np.ndarray,
    running: np.ndarray,
) -> np.ndarray:
    """Return each frame's sums and counts preceding each of `rows`, in `_compute_frame_means` summation order."""
    totals = np.zeros((len(frames), len(rows), *terms.shape[1:]))
    with np.errstate(invalid="ignore", over="ignore"):
        for total, n_back in zip(totals, frames):
            for offset in range(n_back or 1, 0, -1):
                total += (terms if n_back else running)[
                    np.where(position[rows] >= offset, rows - offset, -1)
                ]
    return np.concatenate(totals, axis=2)


def _compute_form_means(
    totals: np.ndarray, has_form: np.ndarray, wanted: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means for all games and the `has_form` mask. `totals` covers only games with form; others get NaN."""
    means = np.full((len(has_form), len(wanted)), np.nan)
    with np.errstate(invalid="ignore"):
        means[has_form] = (totals[:, 0] / totals[:, 1]).take(wanted, axis=1)
    return means, has_form


def _append_packed_numbers(
    rows: pa.RecordBatch, numbers: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    """Append `numbers` as `PACKED_NUMBER_COLUMNS`, with `sizes` giving the number of values in each row."""
    for name, column in zip(
        PACKED_NUMBER_COLUMNS, _pack_numbers(numbers, sizes).flatten()
    ):
        rows = rows.append_column(name, column)
    return rows


def _pack_numbers(numbers: np.ndarray, sizes: np.ndarray) -> pa.StructArray:
    numbers = numbers.ravel()
    offsets = np.append(0, np.cumsum(sizes))
    columns = []
    for dtype in PACKED_NUMBER_COLUMNS.values():
        with np.errstate(invalid="ignore", over="ignore"):
            packed = numbers.astype(dtype)
        byte_offsets = pa.py_buffer((offsets * packed.itemsize).astype(np.int32))
        if dtype is not np.float64:
            wider_idx = np.flatnonzero(
                ((packed != numbers) & ~np.isnan(packed))
                | (packed == _WIDER_TYPE_MARKER)
            )
            packed[wider_idx] = _WIDER_TYPE_MARKER
            numbers = numbers[wider_idx]
            offsets = np.searchsorted(wider_idx, offsets)
        columns.append(
            pa.Array.from_buffers(
                pa.binary(), len(sizes), [None, byte_offsets, pa.py_buffer(packed)]
            )
        )
    return pa.StructArray.from_arrays(columns, list(PACKED_NUMBER_COLUMNS))


def _unpack_numbers(rows: pa.RecordBatch) -> np.ndarray:
    """Decode the `PACKED_NUMBER_COLUMNS` of all rows into one flat array, preserving order."""
    numbers = None
    for name, dtype in reversed(PACKED_NUMBER_COLUMNS.items()):
        packed = np.frombuffer(
            b"".join(rows[name].to_numpy(zero_copy_only=False)), dtype
        )
        numbers, wider_values = packed.astype(float), numbers
        if wider_values is not None:
            numbers[packed == _WIDER_TYPE_MARKER] = wider_values
    return numbers


def _count_packed_numbers(rows: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(rows["_bytes"]).to_numpy()


def _to_floats(numbers: pa.Array) -> list[float]:
    """Convert to a list of floats. Nulls become NaN, so they never match as lookup keys."""
    return numbers.cast(pa.float64()).to_numpy(zero_copy_only=False).tolist()


def _compute_all_frame_means(
    values: np.ndarray, position: np.ndarray, frames: Sequence[int | None], lag: int
) -> np.ndarray:
    """Return each row's means, ordered by metric and then by window frame."""
    return np.stack(
        [_compute_frame_means(values, position, n_back, lag) for n_back in frames],
        axis=2,
    ).reshape(len(position), -1)


def _compute_frame_means(
    values: np.ndarray, position: np.ndarray, n_back: int | None, lag: int
) -> np.ndarray:
    """Compute rolling means over `n_back` rows (expanding if None), lagged by `lag` rows. NaN marks missing values.

    Values are summed oldest first, as in a Spark window, so the results are bit-for-bit identical.
    """
    is_present = ~np.isnan(values)
    terms = np.stack([np.where(is_present, values, 0.0), is_present], axis=1)
    sums = np.zeros_like(terms)
    with np.errstate(invalid="ignore", over="ignore"):
        if n_back is None:
            for step in range(1, position.max() + 1):
                rows = np.flatnonzero(position == step)
                terms[rows] += terms[rows - 1]
        for offset in reversed(
            range(lag, min(lag + (n_back or 1), position.max() + 1))
        ):
            in_bounds = (position[offset:] >= offset)[:, None, None]
            np.add(
                sums[offset:],
                terms[: len(terms) - offset],
                out=sums[offset:],
                where=in_bounds,
            )
        return sums[:, 0] / sums[:, 1]


def compute_component_elo(
    games: pd.DataFrame, start: float, step: float, spread: float
) -> pd.DataFrame:
    """Compute both teams' Elo ratings as of the start of each game's week, for one connected component of teams."""
    (home, away), n_teams = _encode_teams(games)
    result = games["result"].to_numpy()
    ratings = np.full(n_teams, start)
    pregame = np.empty((2, len(games)))
    for _, rows in sorted(games.groupby(["season", "week"]).indices.items()):
        pregame[:, rows] = ratings[home[rows]], ratings[away[rows]]
        with np.errstate(over="ignore"):
            expected = 1 / (1 + 10 ** ((pregame[1, rows] - pregame[0, rows]) / spread))
        ratings += _sum_net_by_team(
            home[rows], away[rows], step * (result[rows] - expected), n_teams
        )
    return games[["season", "week", "home_team", "away_team"]].assign(
        home_rating=pregame[0], away_rating=pregame[1]
    )


def solve_component_margin_edges(
    games: pd.DataFrame, tolerance: float, max_steps: int
) -> pd.DataFrame:
    """Solve one season's ridge regression of margins on teams by preconditioned conjugate gradients."""
    (home, away), n_teams = _encode_teams(games)
    n_games = np.bincount(np.concatenate([home, away]))
    edge = np.zeros(n_teams)
    residual = _sum_net_by_team(home, away, games["margin"].to_numpy(), n_teams)
    direction = residual / (n_games + 1)
    rho = residual @ direction
    for _ in range(max_steps):
        if np.abs(residual).max() <= tolerance:
            break
        matvec = direction + _sum_net_by_team(
            home, away, direction[home] - direction[away], n_teams
        )
        step_size = rho / (direction @ matvec)
        edge += step_size * direction
        residual -= step_size * matvec
        preconditioned = residual / (n_games + 1)
        rho, prev_rho = residual @ preconditioned, rho
        direction = preconditioned + rho / prev_rho * direction
    else:
        raise RuntimeError(f"the ratings did not converge in {max_steps} steps")
    teams = pd.concat([games["home_team"], games["away_team"]]).unique()
    return pd.DataFrame(
        {
            "season": games["season"].iloc[0],
            "team": teams,
            "n_games": n_games,
            "edge": edge,
        }
    )


def _encode_teams(games: pd.DataFrame) -> tuple[np.ndarray, int]:
    """Encode teams as integers in order of first appearance in the home column and then the away column."""
    codes, teams = pd.factorize(pd.concat([games["home_team"], games["away_team"]]))
    return codes.reshape(2, -1), len(teams)


def _sum_net_by_team(
    home: np.ndarray, away: np.ndarray, amounts: np.ndarray, n_teams: int
) -> np.ndarray:
    """Sum per-game amounts by team, adding for the home team and subtracting for the away team."""
    return np.bincount(home, amounts, n_teams) - np.bincount(away, amounts, n_teams)


def _build_design_matrix(games: pa.RecordBatch, scales: np.ndarray) -> np.ndarray:
    features = games["features"].flatten().to_numpy().reshape(games.num_rows, -1)
    return np.column_stack([features / scales, np.ones(games.num_rows)])
