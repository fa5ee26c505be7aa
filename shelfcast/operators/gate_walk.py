"""The sequential stage of the promotion gate replay, over blocks of runs with non-increasing MAE.

Within a block, the next promotion is found by binary search. Most blocks can be pruned:
``blocks_to_open`` uses only their summaries to find those that may cross the promotion threshold.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa

from shelfcast.functions.metrics import scalar_gain_pct

# Bounds on the champion MAE are widened by this factor to allow for floating-point error.
TOLERANCE_FACTOR = 1 + 1e-12

Block = dict[str, Any]
Bounds = tuple[float, float]


def blocks_to_open(
    summaries: Iterable[pa.RecordBatch], thresholds: Sequence[float]
) -> Iterator[dict[str, Any]]:
    """Yield each block, identified by ``block_id``, whose individual runs ``walk`` may need."""
    for _, blocks in _group_by_segment(summaries):
        bounds_by_pct = None
        for block in blocks:
            bounds_by_pct = bounds_by_pct or dict.fromkeys(
                thresholds, [(block["starting_mae"],) * 2]
            )
            outcomes = {
                pct: _propagate_mae_bounds(block, bounds, pct)
                for pct, bounds in bounds_by_pct.items()
            }
            bounds_by_pct = {pct: bounds for pct, (bounds, _) in outcomes.items()}
            if any(needs_runs for _, needs_runs in outcomes.values()):
                yield block


def walk(
    batches: Iterable[pa.RecordBatch], thresholds: Sequence[float]
) -> Iterator[dict[str, Any]]:
    """Replay the gate and yield the ranges of promoted steps for each block and threshold."""
    for _, blocks in _group_by_segment(batches):
        champions = None
        for block in blocks:
            champions = champions or dict.fromkeys(
                thresholds, (block["starting_mae"], 0)
            )
            for pct, (champion_mae, version) in champions.items():
                for first_step, n_steps, n_runs, mae in _promoted_step_ranges(
                    block, champion_mae, pct
                ):
                    yield {
                        "block_id": block["block_id"],
                        "min_gain_pct": pct,
                        "first_step": first_step,
                        "n_promoted_steps": n_steps,
                        "version_before": version,
                    }
                    version += n_runs
                    champions[pct] = mae, version


def _group_by_segment(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[Block]]]:
    blocks = (block.as_py() for batch in batches for block in batch.to_struct_array())
    return groupby(blocks, itemgetter("model_key", "stretch"))


def _beats_champion(mae: float, champion_mae: float | None, pct: float) -> bool:
    return champion_mae is None or scalar_gain_pct(mae, champion_mae) >= pct


def _promoted_step_ranges(
    block: Block, champion_mae: float | None, pct: float
) -> Iterator[tuple]:
    """Yield ``(first step, step count, promotion count, final MAE)`` for each promoted range."""
    steps, min_mae = block["steps"], block["lowest"]
    idx = 0
    while idx < block["n_steps"] and _beats_champion(min_mae, champion_mae, pct):
        if idx or not _beats_champion(block["highest"], champion_mae, pct):
            idx = bisect_left(
                steps,
                True,
                idx,
                key=lambda step: _beats_champion(step["mae"], champion_mae, pct),
            )
        if pct == 0:
            # Ties pass a zero threshold, so every later run is promoted too.
            n_skipped = sum(step["n_runs"] for step in steps[:idx]) if idx else 0
            yield idx, block["n_steps"] - idx, block["n_runs"] - n_skipped, min_mae
            return
        champion_mae = steps[idx]["mae"] if idx else block["highest"]
        yield idx, 1, 1, champion_mae
        idx += 1


def _propagate_mae_bounds(
    block: Block, bounds: list[Bounds], pct: float
) -> tuple[list[Bounds], bool]:
    """Return bounds on the champion MAE after a block, and whether the block's runs must be read.

    A promoted run's MAE is below the required MAE by at most the block's widest gap, so the bounds
    stay about as narrow as those gaps. A missing or non-positive champion MAE is known exactly.
    """
    max_mae = block["highest"]
    min_mae = block["lowest"]
    factor = 1 - pct / 100
    champion_mae = bounds[0][0]
    if champion_mae is None or champion_mae <= 0 or min_mae <= 0:
        if not _beats_champion(max_mae, champion_mae, pct):
            return bounds, False
        bounds = [(max_mae, max_mae)]
        if min_mae <= 0:
            return bounds, False
    if pct == 0:
        return [(min(bounds[0][0], min_mae),) * 2], min_mae <= bounds[0][0] < max_mae

    next_bounds, needs_runs = [], False
    for low, high in bounds:
        for _ in range(block["n_steps"]):
            if not _beats_champion(min_mae, high, pct):
                break
            needs_runs = True
            if not _beats_champion(min_mae, low, pct):
                next_bounds.append(
                    (
                        low,
                        (
                            min(high, min_mae / factor * TOLERANCE_FACTOR)
                            if factor > 0.01
                            else high
                        ),
                    )
                )
            required_low = low * (factor + 1 - TOLERANCE_FACTOR)
            required_high = high * (factor + TOLERANCE_FACTOR - 1)
            low = (
                max_mae
                if required_low >= max_mae
                else max(min_mae, required_low - block["widest_gap"])
            )
            high = max(low, min(max_mae, required_high))
        next_bounds.append((low, high))
    return _merge_ranges(next_bounds), needs_runs


def _merge_ranges(ranges: list[Bounds]) -> list[Bounds]:
    merged = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1]:
            low = merged[-1][0]
            high = max(high, merged.pop()[1])
        merged.append((low, high))
    return merged
