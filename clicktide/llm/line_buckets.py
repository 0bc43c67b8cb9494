"""Find connected components of similar lines that share a MinHash bucket, even when buckets are heavily skewed.

1. Split buckets into parts and compare the lines within each part. This connects most near-duplicates.
2. Any edge missed by the split has an endpoint outside its bucket's largest component (counted in ``strays``).
   If there are few such lines, use them as *probes* and compare them with every part of the bucket.
3. Templated lines can share a bucket yet fall below the similarity threshold, leaving them all disconnected.
   Regroup such buckets with a prefix filter, which has no false negatives, and probe only the resulting groups.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.components import connected_components, with_component_root
from clicktide.llm.documents import stored
from clicktide.llm.grouping import salt_by_key, collect_salted_groups
from clicktide.llm.line_similarity import LineDedupConfig, verified_links
from clicktide.llm.prefix_filter import leading_shingles
from clicktide.operators.skew import join_salted
from clicktide.runtime import get_shuffle_partitions

PART_LINES = 256
# Longer lines count as several lines toward a part's size, capped so that other lines still fit for comparison.
LINE_BYTES = 4 << 10
MIN_PART_LINES = 4
# Approximate cost of shuffling a line to a group, measured in comparisons.
DELIVERY_COST = 32


def _line_weight(line: Column, part_lines: int) -> Column:
    """Return a line's weight toward the part size, based on its byte length."""
    return F.least(
        F.ceil(F.octet_length(line) / LINE_BYTES),
        F.lit(math.ceil(part_lines / MIN_PART_LINES)),
    )


def _split_buckets(buckets: DataFrame, texts: DataFrame, part_lines: int) -> DataFrame:
    """Split buckets into parts of limited line count and text size."""
    weights = texts.select(
        "line_id", _line_weight(F.col("line"), part_lines).alias("room")
    )
    weighted = buckets.join(
        stored(weights.filter(F.col("room") > 1), "long-lines"), "line_id", "left"
    )
    parts = collect_salted_groups(
        weighted, ["key"], "line_id", part_lines, F.coalesce("room", F.lit(1))
    )
    return stored(parts, "bucket-parts")


def _find_edges_within_parts(
    parts: DataFrame, texts: DataFrame, rule: LineDedupConfig
) -> DataFrame:
    """Find edges within each part. Similar lines collide in many bands, so identical parts are deduplicated first."""
    distinct_parts = parts.select("members").filter(F.size("members") > 1).distinct()
    groups = (
        distinct_parts.withColumn("group", F.xxhash64("members"))
        .select("group", F.explode("members").alias("line_id"))
        .join(texts, "line_id")
        .repartition(get_shuffle_partitions(parts.sparkSession), "group")
        .groupBy("group")
        .agg(F.collect_list(F.struct("line_id", "line")).alias("lines"))
    )
    return verified_links(groups.select("lines", F.size("lines").alias("probes")), rule)


def _with_probes(members: DataFrame) -> DataFrame:
    """Materialize the members of groups that may be missing an edge, adding ``is_probe`` and the ``probes`` count.

    Every missing edge has an endpoint outside the largest component, and an endpoint flagged ``may_be_smaller``.
    Whichever of these two sets has fewer lines is used as the group's probes.
    """
    unmerged_count = F.col("strays")
    smaller_count = F.col("smaller")
    group_stats = (
        members.groupBy("key", "root")
        .agg(F.count("*").alias("lines"), F.count_if("may_be_smaller").alias("smaller"))
        .groupBy("key")
        .agg(
            F.max_by("root", F.struct("lines", "root")).alias("largest"),
            (F.sum("lines") - F.max("lines")).alias("strays"),
            F.sum("smaller").alias("smaller"),
            F.sum("lines").alias("rows"),
        )
        .withColumn("probes", F.least(unmerged_count, smaller_count))
    )
    is_probe = F.when(
        smaller_count < unmerged_count, F.col("may_be_smaller")
    ).otherwise(F.col("root") != F.col("largest"))
    unresolved = join_salted(
        members, group_stats.filter("probes > 0"), "key", "rows"
    ).filter("probes > 0")
    return stored(
        unresolved.select(
            "bucket", "key", "line_id", "root", "probes", is_probe.alias("is_probe")
        ),
        "divided",
    )


def _regroup_by_prefix_shingle(
    members: DataFrame, texts: DataFrame, rule: LineDedupConfig
) -> DataFrame:
    """Regroup each bucket's members by prefix shingle, keeping those that pass the group's length filter."""
    lines = stored(texts.join(members, "line_id", "left_semi"), "crowded-lines")
    keyed = members.select("bucket", "line_id", "root").join(
        leading_shingles(lines, rule).hint("merge"), "line_id"
    )
    keyed = stored(
        keyed.withColumn("key", F.xxhash64("bucket", "shingle")).drop("shingle"),
        "leading-shingles",
    )
    size = F.col("size")
    max_partner = F.col("max_partner")
    group_stats = keyed.groupBy("key").agg(
        F.min(size).alias("least_size"),
        F.max(max_partner).alias("most_allowed"),
        F.count("*").alias("rows"),
    )
    length_filter = (max_partner >= F.col("least_size")) & (
        size <= F.col("most_allowed")
    )
    candidates = join_salted(
        keyed, group_stats.filter("rows > 1"), "key", "rows"
    ).filter(length_filter)
    return stored(
        candidates.withColumn("may_be_smaller", max_partner >= size), "regrouped"
    )


def _regroup_large_buckets(
    members: DataFrame, texts: DataFrame, rule: LineDedupConfig, part_lines: int
) -> DataFrame:
    """Regroup buckets with more than ``part_lines`` probes, where doing so lowers the estimated cost."""
    large_buckets = members.filter(F.col("probes") > part_lines)
    if large_buckets.isEmpty():
        return members
    regrouped = _with_probes(_regroup_by_prefix_shingle(large_buckets, texts, rule))
    cost = F.col("probes") + DELIVERY_COST
    savings = large_buckets.select("bucket", cost.alias("saved")).union(
        regrouped.select("bucket", -cost)
    )
    improved = stored(
        savings.groupBy("bucket")
        .agg(F.sum("saved").alias("saved"))
        .filter("saved > 0"),
        "cheaper",
    )
    return members.join(improved, "bucket", "left_anti").unionByName(
        regrouped.join(improved, "bucket", "left_semi")
    )


def _find_probe_edges(
    groups: DataFrame, texts: DataFrame, rule: LineDedupConfig, part_lines: int
) -> DataFrame:
    """Find edges by comparing each group's probes with all of its lines, one pair of parts at a time."""
    line = F.struct("root", "line").alias("line")
    weight = _line_weight(F.col("line.line"), part_lines)
    members = stored(
        groups.join(texts, "line_id").select("key", "is_probe", line), "members"
    )
    salted = salt_by_key(members, ["key"], "line", part_lines, weight)
    probe_lines = salted.filter("is_probe").select(
        "key", "line", F.col("parts").alias("targets")
    )
    probes = (
        collect_salted_groups(
            probe_lines, ["key", "targets"], "line", part_lines, weight
        )
        .select(
            "key",
            "members",
            F.explode(F.sequence(F.lit(0), F.col("targets") - 1)).alias("part"),
        )
        .repartition(get_shuffle_partitions(groups.sparkSession), "key", "part")
    )
    targets = salted.groupBy("key", "part").agg(F.collect_list("line").alias("others"))
    part_pairs = probes.join(targets.hint("merge"), ["key", "part"])
    candidates = part_pairs.select(
        F.concat("members", "others").alias("lines"), F.size("members").alias("probes")
    )
    return verified_links(candidates, rule)


def find_bucket_components(
    buckets: DataFrame,
    texts: DataFrame,
    rule: LineDedupConfig,
    part_lines: int = PART_LINES,
) -> DataFrame:
    """Return the components of similar lines that share a ``key``, in the format of ``connected_components``.

    ``buckets`` and ``texts`` are materialized tables mapping each ``line_id`` to its keys and to its ``line``.
    Tasks process parts of about ``part_lines`` lines, or fewer for long lines. Part size does not affect the result.
    """
    parts = _split_buckets(buckets, texts, part_lines)
    components = connected_components(_find_edges_within_parts(parts, texts, rule))
    split_members = parts.filter("parts > 1").select(
        "key", F.explode("members").alias("line_id")
    )
    if split_members.isEmpty():
        return components
    whole_buckets = split_members.withColumns(
        {"bucket": F.col("key"), "may_be_smaller": F.lit(True)}
    )
    unresolved = _with_probes(
        stored(with_component_root(whole_buckets, "line_id", components), "crowded")
    )
    if unresolved.isEmpty():
        return components
    groups = _regroup_large_buckets(unresolved, texts, rule, part_lines)
    return connected_components(
        components.union(_find_probe_edges(groups, texts, rule, part_lines))
    )
