"""Test vectorized alignment, hashing and sorting against reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from clicktide.llm.alignment import find_similar_passages_batch, find_similar_passages
from clicktide.llm.arrays import argsort_hashes, mix_bits
from clicktide.llm.words import Words


def reference_runs(target, source):
    runs, search_start = [], 0
    for target_pos, shingle in enumerate(target):
        if shingle in source:
            source_pos = source.index(
                shingle, search_start if shingle in source[search_start:] else 0
            )
            if not runs or runs[-1][1::2] != [target_pos, source_pos]:
                runs.append([target_pos, target_pos, source_pos, source_pos])
            runs[-1][1::2] = target_pos + 1, (search_start := source_pos + 1)
    return runs


def reference_passages(target, source, width, threshold):
    runs = reference_runs(target, source)
    passages = []
    for run_index, (start, _, low, _) in enumerate(runs):
        if passages and start < passages[-1][1]:
            continue
        end, verified_end, high = start, start, low
        for run_start, run_end, source_start, source_end in runs[run_index:]:
            if (
                max(run_start - end, abs(source_start - high)) > width // 2
                or end - verified_end > 2 * width
            ):
                break
            end = run_end
            low = min(low, source_start)
            high = max(high, source_end)
            target_set = set(target[start:end])
            source_set = set(source[low:high])
            if (
                min(end - start, high - low) >= width
                and len(target_set & source_set) / len(target_set | source_set)
                >= threshold
            ):
                verified_end = end
        if verified_end > start:
            passages.append((start, verified_end))
    return passages


@pytest.mark.parametrize("vocabulary", [1, 4, 20, 100, 10_000])
@pytest.mark.parametrize(
    "width, threshold", [(3, 0.5), (10, 0.8), (20, 0.8), (10, 1.0)]
)
def test_single_and_batch_alignment_match_reference(vocabulary, width, threshold):
    rng, pairs = random.Random(vocabulary), []
    for _ in range(200):
        source = rng.choices(range(vocabulary), k=rng.randrange(80))
        edits = (
            [[old], [], [rng.randrange(2 * vocabulary)], [old, rng.choice(source)]]
            for old in source
        )
        pairs.append(
            (
                [
                    new
                    for options in edits
                    for new in rng.choices(options, [20, 1, 2, 1])[0]
                ],
                source,
            )
        )
    expected = [reference_passages(*pair, width, threshold) for pair in pairs]
    assert (
        any(expected)
        and [list(find_similar_passages(*pair, width, threshold)) for pair in pairs]
        == expected
    )

    sequences = [np.array(pair[side], np.uint64) for side in (0, 1) for pair in pairs]
    actual = find_similar_passages_batch(
        mix_bits(np.concatenate(sequences)),
        np.array([*map(len, sequences)]),
        width,
        threshold,
    )
    assert list(actual) == [
        (index, *passage)
        for index, passages in enumerate(expected)
        for passage in passages
    ]


@pytest.mark.parametrize("count", [0, 1, 300])
def test_word_hashes_match_xxh64_for_all_lengths(count):
    # Synthetic words of arbitrary bytes.
    rng = random.Random(count)
    words = [
        bytes(rng.choices(range(33, 256), k=length))
        for _ in range(count)
        for length in range(40, 0, -1)
    ]
    assert Words(pa.array([None, b" ".join(words)])).hashed().tolist() == [
        xxh64_intdigest(word) for word in words
    ]


@given(st.lists(st.integers(-20, 20) | st.integers(-(2**63), 2**63 - 1)))
def test_hashes_are_sorted_stably_even_if_only_their_low_bits_differ(values):
    assert argsort_hashes(np.array(values, np.int64)).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
