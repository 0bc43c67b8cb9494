import random
from itertools import combinations

import pytest

from clicktide.llm import line_buckets, prefix_filter
from clicktide.llm.line_dedup import drop_duplicate_lines
from clicktide.llm.line_similarity import LineDedupConfig
from clicktide.runtime import create_small_dataframe
from tests.llm.corpus import (
    id_sort_key,
    find_connected_components,
    make_docs,
    make_edge_case_rows,
    random_text,
    collect_dicts,
    split_words,
    with_clashing_columns,
)
from tests.support import in_order


@pytest.fixture
def verified(monkeypatch):
    """Record the size in ``bytes`` and maximum ``comparisons`` of each line group passed to ``verified_links``."""
    group_stats = []
    original_verified_links = line_buckets.verified_links

    def spy_verified_links(groups, rule):
        metric_exprs = (
            "octet_length(array_join(lines.line, '')) AS bytes",
            "probes * size(lines) AS comparisons",
        )
        group_stats.extend(groups.selectExpr(*metric_exprs).collect())
        return original_verified_links(groups, rule)

    monkeypatch.setattr(line_buckets, "verified_links", spy_verified_links)
    return group_stats


def shingles(line):
    return {line[start : start + 5] for start in range(max(1, len(line) - 4))}


def is_similar(left, right):
    return 5 * len(left & right) >= 4 * len(left | right)


def dedup_lines_by_brute_force(rows):
    """Return each row's ID and deduplicated text, computed by comparing all pairs of lines."""
    documents = sorted(
        {row[:2] for row in rows if row[1] is not None},
        key=lambda row: id_sort_key(row[0]),
    )
    shingle_sets = {
        (doc_index, line_no): shingles(line)
        for doc_index, (_, text) in enumerate(documents)
        for line_no, line in enumerate(text.split("\n"))
        if split_words(line)
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    removed = {
        position
        for position, root in find_connected_components(
            shingle_sets, similar_pairs
        ).items()
        if position != root
    }
    deduped_texts = {
        (doc_id, text): "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_index, line_no) not in removed
        )
        for doc_index, (doc_id, text) in enumerate(documents)
    }
    return in_order((row[0], deduped_texts.get(row[:2])) for row in rows)


def variants(count, seed):
    """Yield copies of one line with up to three characters replaced, so that only some pairs are similar."""
    rng = random.Random(seed)
    original = random_text(14, seed)
    for _ in range(count):
        changed_indices = rng.sample(range(len(original)), rng.randint(1, 3))
        yield "".join(
            "é" if index in changed_indices else char
            for index, char in enumerate(original)
        )


def test_keeps_one_line_per_connected_component(spark):
    chain_text = random_text(40, "chain")
    rows = make_edge_case_rows() + [
        (1, "abcdefghijklm\n\nOk.\n \n" + chain_text[:100], "web"),
        (2, f"abcdefghijkl\nOk.\nOk!\n\n \n{chain_text[16:116]}\n", "web"),
        (3, f"{random_text(9, 3)}\n{chain_text[8:108]}\n{random_text(9, 3)}", "web"),
        (4, "012345678\n01234567\n0123456", "web"),
        (None, "Ok.", "web"),
    ]
    actual = collect_dicts(
        drop_duplicate_lines(with_clashing_columns(make_docs(spark, rows)))
    )
    assert in_order(
        (row["doc_id"], row["text"]) for row in actual
    ) == dedup_lines_by_brute_force(rows)

    by_id = {row["doc_id"]: row for row in actual}
    assert (by_id[2]["text"], by_id[2]["n_removed_lines"]) == ("Ok!\n\n \n", 3)
    assert [tuple(removal.values()) for removal in by_id[3]["removed"]] == [
        (1, 1, 4),
        (2, 3, 0),
    ]
    # A Jaccard similarity of 4/5 is exactly at the threshold; 3/4 is below it.
    assert by_id[4]["text"] == "012345678\n0123456"
    assert (
        by_id[9001]["text"],
        by_id[9001]["n_removed_lines"],
        by_id[9001]["removed"],
    ) == (None, 0, [])


@pytest.mark.parametrize("part_lines", [3, 256])
def test_splitting_skewed_buckets_misses_no_duplicates(spark, part_lines):
    rows = list(
        enumerate(
            map(
                "{}\nAll rights reserved.\n{}".format,
                variants(150, 1),
                variants(150, 2),
            )
        )
    )
    actual = drop_duplicate_lines(
        make_docs(spark, rows), LineDedupConfig(recall=0.99999), part_lines
    ).select("doc_id", "text")
    expected = dedup_lines_by_brute_force(rows)
    assert in_order(actual.collect()) == expected
    assert 20 < sum(len(text.splitlines()) for _, text in expected) < 280


@pytest.mark.parametrize("ranked", [100, prefix_filter.RANKED_SHINGLES])
def test_finds_exact_components_of_templated_lines_with_few_comparisons(
    spark, monkeypatch, verified, ranked
):
    monkeypatch.setattr(prefix_filter, "RANKED_SHINGLES", ranked)
    rng = random.Random(1)
    template_values = [
        (rng.randrange(10**8, 10**9), rng.randrange(10**5, 10**6)) for _ in range(900)
    ]
    lines = [
        f"Posted by user {user} on the forum at {time}, all rights reserved..."
        for user, time in template_values
    ]
    # Add variants that keep 56 of the original 70 shingles, change one digit, or drop most distinguishing digits.
    lines += [line[:60] for line in lines[:40]] + [
        f"{line[:19]}x{line[20:]}" for line in lines[30:70]
    ]
    lines += [f"{line[:15]}{line[22:41]}{line[46:]}" for line in lines[:40]]
    shingle_sets = [shingles(line) for line in lines]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    expected = [
        edge
        for edge in find_connected_components(range(len(lines)), similar_pairs).items()
        if edge[0] != edge[1]
    ]

    lines_df = create_small_dataframe(
        spark, list(enumerate(lines)), "line_id long, line string"
    )
    actual = line_buckets.find_bucket_components(
        lines_df.selectExpr("7L AS key", "line_id"),
        lines_df,
        LineDedupConfig(),
        part_lines=16,
    )
    assert in_order(actual.collect()) == expected and len(expected) >= 80
    assert sum(group.comparisons for group in verified) < len(lines) ** 2 / 20


def test_verifies_long_near_duplicate_lines_in_bounded_groups(spark, verified):
    long_line = random_text(8_000, "long")
    deduped_df = drop_duplicate_lines(
        make_docs(spark, [(doc_id, f"{doc_id} {long_line}") for doc_id in range(100)])
    )
    assert [row["doc_id"] for row in collect_dicts(deduped_df) if row["text"]] == [0]
    assert (
        max(group.bytes for group in verified)
        < 2 * line_buckets.PART_LINES * line_buckets.LINE_BYTES
    )


def test_default_lsh_bands_have_high_recall_at_threshold(spark):
    # The shorter line has 80 of the longer one's 100 shingles.
    rows = [
        (seed, f"{random_text(30, seed)[:104]}\n{random_text(30, seed)[:84]}")
        for seed in range(1000)
    ]
    n_similar = sum("\n" not in dedup_lines_by_brute_force([row])[0][1] for row in rows)
    n_removed = sum(
        row["n_removed_lines"]
        for row in collect_dicts(drop_duplicate_lines(make_docs(spark, rows)))
    )
    assert 900 < 0.98 * n_similar <= n_removed <= n_similar


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert collect_dicts(drop_duplicate_lines(make_docs(spark, []))) == []
    with pytest.raises(ValueError):
        LineDedupConfig(threshold=0)
