"""Windowed aggregations of player activity, with reconciliation checks and rollups."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.columns import all_of, explode_literals, sum_or_zero
from clicktide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    floor_time,
    utc_date,
)
from clicktide.operators.basics import rank_top_n
from clicktide.operators.messages import (
    MAX_TYPE_LENGTH,
    POSITION_COLUMNS,
    deduplicate_messages,
    exclude_archived_events,
    usable,
)
from clicktide.operators.sessions import SESSION_GAP
from clicktide.operators.skew import with_running_aggregate

WINDOW_KEY = ("window_start", "window_end", "user_id", "event_type")
WINDOW_MEASURES = ("total_value", "event_count")
WINDOW_TOTALS_SCHEMA = (
    "window_start timestamp, window_end timestamp, user_id int, event_type string, "
    "total_value bigint, event_count bigint"
)

ROLLUP_GRAINS = {"hour": HOUR, "day": DAY}

# The event type that starts playback, and all event types that end a playback in progress.
PLAY = "play"
PLAYBACK_TYPES = (PLAY, "pause", "stop")
# The event type that a player emits when playback stalls for buffering.
BUFFER_EVENT_TYPE = "buffer"


def activity_aggregates() -> list[Column]:
    """Return aggregates for the sum of non-null values (null if there are none) and the event count."""
    return [F.sum("value").alias("total_value"), F.count("*").alias("event_count")]


def flatten_window(totals: DataFrame) -> DataFrame:
    """Replace Spark's ``window`` struct with ``window_start`` and ``window_end``."""
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return totals.select(
        *bounds, *(name for name in totals.columns if name != "window")
    )


def compute_window_totals(events: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Sum values and count events per user, event type and epoch-aligned window, for batch or streaming input."""
    window = F.window("event_time", f"{window_seconds} seconds")
    return flatten_window(
        events.groupBy(window, "user_id", "event_type").agg(*activity_aggregates())
    )


def compute_window_totals_by_size(
    events: DataFrame, window_seconds: Sequence[int]
) -> DataFrame:
    """Return the result of :func:`compute_window_totals` for several window sizes in one pass over the events."""
    window_size = F.col("size")
    return (
        events.withColumn("size", explode_literals(sorted(set(window_seconds))))
        .withColumn("window_start", floor_time("event_time", window_size))
        .withColumn(
            "window_end",
            F.timestamp_seconds(epoch_seconds("window_start") + window_size),
        )
        .groupBy(*WINDOW_KEY)
        .agg(*activity_aggregates())
    )


def recompute_window_totals(
    archived: DataFrame, window_seconds: int = MINUTE
) -> DataFrame:
    """Recompute window totals from the archive's valid, deduplicated messages."""
    return compute_window_totals(deduplicate_messages(usable(archived)), window_seconds)


def get_latest_windows(totals: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` serving rows by window start, ranked in ``row_no`` with ties broken by ``id``."""
    return rank_top_n(totals, [F.desc("window_start"), F.asc("id")], count, "row_no")


def reconcile_totals(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Full outer join computed and stored totals, prefixing stored measures with ``stored_`` and adding a ``finding``.

    Each key is ``missing`` (computed only), ``extra`` (stored only), or ``matching`` or ``differing`` (in both).
    """
    stored_aliases = {
        name: f"stored_{name}" for name in stored.columns if name not in WINDOW_KEY
    }
    counts_match = F.col("event_count") == F.col("stored_event_count")
    finding = (
        F.when(F.col("stored_event_count").isNull(), "missing")
        .when(F.col("event_count").isNull(), "extra")
        .when(
            counts_match & F.col("total_value").eqNullSafe(F.col("stored_total_value")),
            "matching",
        )
        .otherwise("differing")
    )
    joined = computed.join(
        stored.withColumnsRenamed(stored_aliases), list(WINDOW_KEY), "full"
    )
    return joined.withColumn("finding", finding)


def audit_daily_totals(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return daily key counts per reconciliation finding, and the computed minus the stored event count."""
    findings = ("matching", "differing", "missing", "extra")
    return (
        reconcile_totals(computed, stored)
        .groupBy(utc_date("window_start").alias("window_date"))
        .agg(
            *(
                F.count_if(F.col("finding") == finding).alias(f"{finding}_keys")
                for finding in findings
            ),
            (sum_or_zero("event_count") - sum_or_zero("stored_event_count")).alias(
                "event_count_gap"
            ),
        )
    )


def roll_up(totals: DataFrame) -> DataFrame:
    """Roll up users, events and value per event type by hour and by day. A null type marks the all-types total."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("window_start", seconds).alias("period_start"),
        )
        for grain, seconds in ROLLUP_GRAINS.items()
    ]
    period_cols = ["grain", "period_start"]
    return (
        totals.select("*", F.inline(F.array(*periods)))
        .groupingSets(
            [[*period_cols, "event_type"], period_cols], *period_cols, "event_type"
        )
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.sum("event_count").alias("event_count"),
            F.sum("total_value").alias("total_value"),
        )
    )


def compute_daily_activity(archived: DataFrame, recent: DataFrame) -> DataFrame:
    """Aggregate events, users and value per date and type over the archive and any unarchived ``recent`` events."""
    historical = deduplicate_messages(usable(archived)).withColumn(
        "is_recent", F.lit(False)
    )
    unarchived = exclude_archived_events(usable(recent), archived).withColumn(
        "is_recent", F.lit(True)
    )
    return (
        historical.unionByName(unarchived.select(*historical.columns))
        .groupBy(utc_date("event_time").alias("event_date"), "event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("users"),
            F.sum("value").alias("total_value"),
            F.count_if("is_recent").alias("from_topic"),
        )
    )


def compute_daily_playback(
    archived: DataFrame, timeout_seconds: int = SESSION_GAP
) -> DataFrame:
    """Compute the play count and seconds played per user and date.

    A play lasts until the user's next play, pause or stop, ordered by time and then topic position. If none follows
    within ``timeout_seconds``, the play is unclosed and has zero duration. Only the last event in a given second can
    extend past that second, so events are pre-aggregated to one row per user and second before sorting.
    """
    controls = archived.filter(F.col("event_type").isin(*PLAYBACK_TYPES)).dropna(
        subset=["user_id", "event_time"]
    )
    is_play = F.col("event_type") == PLAY
    playback_by_second = (
        deduplicate_messages(controls)
        .groupBy("user_id", epoch_seconds("event_time").alias("second"))
        .agg(
            F.count_if(is_play).alias("plays"),
            F.max_by(is_play, F.struct(*POSITION_COLUMNS)).alias("playing"),
        )
    )
    with_next_second = with_running_aggregate(
        playback_by_second,
        "next_second",
        F.min,
        "second",
        position=-F.col("second"),
        slice_width=DAY,
        by=["user_id"],
        include_current=False,
    )
    duration = F.col("next_second") - F.col("second")
    is_closed = F.coalesce(duration <= timeout_seconds, F.lit(False))
    return (
        with_next_second.filter(F.col("plays") > 0)
        .groupBy("user_id", utc_date(F.timestamp_seconds("second")).alias("play_date"))
        .agg(
            F.sum("plays").alias("plays"),
            F.count_if(F.col("playing") & ~is_closed).alias("unclosed_plays"),
            sum_or_zero(F.when(F.col("playing") & is_closed, duration)).alias(
                "played_seconds"
            ),
        )
    )


def compute_hourly_stalls(archived: DataFrame) -> DataFrame:
    """Compute hourly stalls per play, and the share of active users with a stall, which is robust to outlier users."""
    event_type = F.col("event_type")
    return (
        deduplicate_messages(usable(archived))
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"), "user_id")
        .agg(
            F.count_if(event_type == PLAY).alias("plays"),
            F.count_if(event_type == BUFFER_EVENT_TYPE).alias("stalls"),
        )
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("stalls") > 0).alias("stalled_users"),
            F.sum("plays").alias("plays"),
            F.sum("stalls").alias("stalls"),
        )
        .withColumn("stalls_per_play", F.try_divide("stalls", "plays"))
        .withColumn("stalled_share", F.col("stalled_users") / F.col("users"))
    )


def find_incompatible_totals(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return totals a manually created table of ``stored`` rows would reject or overwrite, with the first ``reason``.

    The table is assumed to have 32-bit timestamps, non-nullable 32-bit measures and ASCII case-insensitive keys.
    """
    event_type = F.col("event_type")
    lowercase_type = F.translate(
        event_type, string.ascii_uppercase, string.ascii_lowercase
    )
    join_key = F.struct(
        "window_start", "window_end", "user_id", lowercase_type.alias("folded")
    ).alias("loose_key")
    key_collisions = (
        computed.select(join_key, event_type)
        .union(stored.select(join_key, event_type))
        .groupBy("loose_key")
        .agg((F.min(event_type) != F.max(event_type)).alias("clashes"))
        .filter("clashes")
    )
    times_in_range = all_of(
        epoch_seconds(bound).between(1, 2**31 - 1)
        for bound in ("window_start", "window_end")
    )
    reason = (
        F.when(F.length(event_type) > MAX_TYPE_LENGTH, "long_type")
        .when(~times_in_range, "time_range")
        .when(F.col("total_value").isNull(), "null_total")
        .when(
            ~all_of(
                F.col(measure).between(-(2**31), 2**31 - 1)
                for measure in WINDOW_MEASURES
            ),
            "overflow",
        )
        .when(F.col("clashes"), "key_clash")
    )
    joined = computed.select("*", join_key).join(key_collisions, "loose_key", "left")
    return joined.select(*WINDOW_KEY, *WINDOW_MEASURES, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
