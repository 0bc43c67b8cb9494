"""Assign a source block to each slot of a data mix. The schedule is deterministic given the source sizes and a seed."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from clicktide.llm.arrays import expand_ranges, segment_ids, mix_bits

SLOT_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, length long"
)

_FEISTEL_ROUNDS = 6


def allocate_budget(
    budget: Fraction, weights: Sequence[float], limits: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate ``budget`` by weight, capping each allocation at its limit and redistributing the excess."""
    allocations = [Fraction(0)] * len(weights)
    remaining_weight = sum(map(Fraction, weights))
    nonzero_indexes = (index for index, weight in enumerate(weights) if weight)
    for index in sorted(
        nonzero_indexes, key=lambda index: limits[index] / Fraction(weights[index])
    ):
        weight = Fraction(weights[index])
        allocations[index] = min(limits[index], budget * weight / remaining_weight)
        budget = budget - allocations[index]
        remaining_weight = remaining_weight - weight
    return allocations


def draw_counts(
    quotas: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield per-source counts that split ``quotas`` into batches of ``batch_size``. The last batch may be smaller.

    Each batch is a multinomial sample weighted by the remaining quotas. Draws that exceed a quota are resampled, so
    the batches vary like independent samples but still sum to the quotas exactly.
    """
    remaining = quotas.copy()
    while remaining.any():
        previous = remaining.copy()
        target_remaining = max(0, remaining.sum() - batch_size)
        while shortfall := remaining.sum() - target_remaining:
            remaining -= np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
        yield previous - remaining


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``, without a lookup table.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range.
    """
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indexes.copy()
    pending = np.arange(len(indexes))
    while len(pending):
        half_width = half_widths[pending]
        values = permuted[pending].astype(np.uint64)
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        left = values >> half_width
        right = values & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = mix_bits(key + np.uint64(1))
            left, right = right, left ^ (mix_bits(right ^ key) & mask)
        permuted[pending] = left << half_width | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted


@dataclass(frozen=True)
class MixSchedule:
    """Samples exactly ``wanted`` words from each source of ``sizes`` words, in fixed-size blocks and shards.

    Each source is read in *epochs*, each with its own shuffled block order and any partial final block last.
    No block is repeated until all have been used. The last sampled block is truncated to the target word count.

    Consecutive shards form *groups*, each with about the square root of the total shard count. Sampling the groups'
    counts up front lets each group's slots be generated by a separate task.
    """

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def _blocks_in(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)

    def groups(self) -> Iterator[tuple[int, list[int], list[int]]]:
        """Yield each group's first shard and the per-source counts of blocks drawn before and within the group."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        quotas = epochs * self._blocks_in(self.sizes) + self._blocks_in(remainder)
        shards_per_group = math.isqrt(int(quotas.sum()) // self.shard_blocks) + 1
        drawn = np.zeros_like(quotas)
        rng = np.random.default_rng([self.seed, 0])
        for group_index, counts in enumerate(
            draw_counts(quotas, shards_per_group * self.shard_blocks, rng)
        ):
            yield group_index * shards_per_group, drawn.tolist(), counts.tolist()
            drawn += counts

    def slots(
        self, first_shard: int, drawn: Sequence[int], quotas: Sequence[int]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the slot assignments for a group from :meth:`groups`, one record batch per shard."""
        drawn = np.array(drawn)
        rng = np.random.default_rng([self.seed, 1, first_shard])
        for shard, counts in enumerate(
            draw_counts(np.array(quotas), self.shard_blocks, rng), first_shard
        ):
            source = segment_ids(counts)
            size = self.sizes[source]
            epoch, position = np.divmod(
                expand_ranges(drawn, counts), self._blocks_in(size)
            )
            keys = mix_bits(
                mix_bits((source << 32 | epoch).astype(np.uint64))
                + np.uint64(self.seed)
            )
            block = position.copy()
            is_full = position < size // self.block_words
            block[is_full] = permute(
                position[is_full], size[is_full] // self.block_words, keys[is_full]
            )
            remaining_words = (
                np.minimum(size, self.wanted[source] - epoch * size)
                - position * self.block_words
            )
            columns = {
                "shard": np.full(len(source), shard),
                "slot": rng.permutation(len(source)),
                "source_no": source,
                "epoch": epoch,
                "block": block,
                "length": np.minimum(remaining_words, self.block_words),
            }
            yield pa.record_batch(columns)
            drawn += counts
