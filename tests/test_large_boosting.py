"""Tests for gradient boosting over blocks of binned games, which should produce the same trees as MLlib."""

from dataclasses import replace

import numpy as np
import pytest

from formcast import boosting_kernels


@pytest.mark.parametrize("sign", [-1, 1])
def test_full_block_of_max_residuals_sums_exactly(sign):
    n_games = boosting_kernels.MAX_GAMES_PER_BLOCK
    signs = np.full(n_games, sign, np.int8)
    block = (
        np.arange(n_games, dtype=np.uint64),
        signs,
        np.zeros((1, n_games), np.uint16),
        -100.0 * signs,
    )
    full, sampled = (
        boosting_kernels.residual_tally(block, [], ([], [], []), [0], 7, rate, False)
        for rate in (1, 0.9)
    )
    assert full[0, :, 0, 0].tolist() == [
        n_games,
        4 * sign * n_games / boosting_kernels.RESIDUAL_UNIT,
    ]
    assert sampled[0, 0, 0, 0] == pytest.approx(0.9 * n_games, rel=0.01)
