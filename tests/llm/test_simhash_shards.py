"""Shards of near-duplicate search: no pair is missed and copies stay bounded at any depth of the trees."""

import numpy as np
import pytest

from contrail.llm import simhash


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 7])
@pytest.mark.parametrize("levels", [0, 4, 16])
def test_neighbours_meet_and_copies_stay_bounded(distance, levels):
    rng = np.random.default_rng(distance)
    points = rng.integers(0, 2**64, 2000, np.uint64)
    near = points.copy()
    for _ in range(distance):
        near ^= np.uint64(1) << rng.integers(0, 64, len(near)).astype(np.uint64)
    row, shard, home = simhash.shards(np.concatenate([points, near]), distance, levels)
    blocks = simhash.blocks(distance)
    assert np.bincount(row).max() <= 64 + len(blocks)
    assert (np.bincount(row[home], minlength=4000) == len(blocks)).all()
    lives = set(zip(row[home].tolist(), shard[home].tolist(), strict=True))
    met = {r - 2000 for r, s in zip(row.tolist(), shard.tolist(), strict=True) if r >= 2000 and (r - 2000, s) in lives}
    assert met == set(range(2000))
