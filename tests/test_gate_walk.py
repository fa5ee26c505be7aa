"""Check that the promotion walk selects the same runs with block pruning as with a full scan."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from shelfcast.operators.gate_walk import blocks_to_open, walk


def non_increasing_mae_blocks(rng):
    """Yield blocks from one to four non-increasing MAE sequences, which may start at or below 0."""
    for _ in range(rng.randint(1, 4)):
        maes = [rng.choice([100.0, 100.0, 60.0, 1e-30, 0.0, -1.0, -3.0])]
        decay = 0.1 ** rng.randint(2, 4)
        for _ in range(rng.randrange(200) if maes[0] > 0 else 0):
            maes.append(
                maes[-1]
                * (1 - rng.choice([0, 0.01, rng.random() * decay, *[decay] * 5]))
            )
        block_size = rng.choice([3, 16])
        yield from (
            maes[start : start + block_size]
            for start in range(0, len(maes), block_size)
        )


def to_record_batches(blocks, starting_mae, unpruned_ids):
    rows = [
        {
            "model_key": "m",
            "stretch": None,
            "starting_mae": starting_mae,
            "block_id": block_id,
            "highest": maes[0],
            "lowest": maes[-1],
            "widest_gap": max(
                (high - low for high, low in pairwise(maes)), default=0.0
            ),
            "n_steps": len(maes),
            "n_runs": len(maes),
            "steps": (
                [{"mae": mae, "n_runs": 1} for mae in maes]
                if block_id in unpruned_ids
                else None
            ),
        }
        for block_id, maes in enumerate(blocks)
    ]
    return [pa.RecordBatch.from_pylist(rows)]


@pytest.mark.parametrize("threshold", [0, 0.001, 1, 10, 100])
@pytest.mark.parametrize("starting_mae", [None, 0.0, -1.0, 50.0, 100.0])
def test_pruned_walk_matches_full_scan(threshold, starting_mae):
    for seed in range(12):
        blocks = list(non_increasing_mae_blocks(random.Random(seed)))
        champion_mae = starting_mae
        expected = []
        for block_id, maes in enumerate(blocks):
            for step, mae in enumerate(maes):
                if (
                    champion_mae is None
                    or (100 * (1 - mae / champion_mae) if champion_mae else 0)
                    >= threshold
                ):
                    expected.append((block_id, step))
                    champion_mae = mae
        unpruned = blocks_to_open(
            to_record_batches(blocks, starting_mae, ()), [threshold]
        )
        batches = to_record_batches(
            blocks, starting_mae, {block["block_id"] for block in unpruned}
        )
        assert expected == [
            (row["block_id"], row["first_step"] + step)
            for row in walk(batches, [threshold])
            for step in range(row["n_promoted_steps"])
        ]
