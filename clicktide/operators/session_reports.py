"""Session metrics: bounce rates, durations, concurrency and timeout sensitivity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicktide.functions.times import HOUR, MINUTE, epoch_seconds, period_index
from clicktide.operators.quantiles import estimate_percentiles
from clicktide.operators.sessions import (
    BOUNCE_RULES,
    fragments,
    is_bounce,
    get_rare_types_by_slot,
    session_date,
    event_type_aggregates,
)
from clicktide.operators.skew import repartition_by_row_count


def compute_bounce_rates(
    sessions: DataFrame, rules: Sequence[str] = tuple(BOUNCE_RULES)
) -> DataFrame:
    """Compute the session count, bounce count and bounce rate for each date and bounce rule."""
    return (
        sessions.groupBy(session_date())
        .agg(
            F.count("*").alias("sessions"),
            *(F.sum(is_bounce(rule)).alias(rule) for rule in rules),
        )
        .unpivot(["session_date", "sessions"], list(rules), "bounce_rule", "bounces")
        .select("session_date", "bounce_rule", "sessions", "bounces")
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
    )


def compute_duration_range(sessions: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum session duration in seconds."""
    return sessions.agg(
        F.min("session_duration_sec").alias("min_session_duration"),
        F.max("session_duration_sec").alias("max_session_duration"),
    )


def estimate_duration_percentiles(
    sessions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles for each date."""
    durations = sessions.select(
        session_date(), F.col("session_duration_sec").alias("duration_sec")
    )
    return estimate_percentiles(
        durations, "session_date", "duration_sec", percentiles, count_as="sessions"
    )


def daily_summary(sessions: DataFrame) -> DataFrame:
    """Compute daily session, user, new user and event counts, bounce rate, and mean and median duration.

    The median is exact. It uses a histogram of whole seconds, which avoids shuffling a date's sessions to one task.
    """
    previous_date = F.lag("session_date").over(
        Window.partitionBy("user_id").orderBy("session_id")
    )
    histogram = (
        sessions.select("*", session_date())
        .withColumn("first_of_date", ~previous_date.eqNullSafe(F.col("session_date")))
        .groupBy("session_date", F.col("session_duration_sec").alias("duration"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("first_of_date").alias("users"),
            F.count_if(F.col("session_id") == 1).alias("new_users"),
            F.sum("total_events").alias("total_events"),
            F.sum("is_bounce").alias("bounces"),
        )
    )
    date_window = Window.partitionBy("session_date")
    ranked = histogram.withColumn(
        "past_middle",
        2 * F.sum("sessions").over(date_window.orderBy("duration"))
        - F.sum("sessions").over(date_window),
    )
    lower_median = F.min(F.when(F.col("past_middle") >= 0, F.col("duration")))
    upper_median = F.min(F.when(F.col("past_middle") > 0, F.col("duration")))
    return ranked.groupBy("session_date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("sessions", "users", "new_users", "total_events")
        ),
        (F.sum("bounces") / F.sum("sessions")).alias("bounce_rate"),
        (F.sum(F.col("duration") * F.col("sessions")) / F.sum("sessions")).alias(
            "avg_duration_sec"
        ),
        ((lower_median + upper_median) / 2).alias("median_duration_sec"),
    )


def compute_hourly_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute each hour's open session count, peak per-second concurrency and earliest peak time.

    A session emits +1 and -1 deltas for every hour it overlaps, so the sweep line runs independently per hour,
    over at most one net delta per second.
    """
    start = epoch_seconds("session_start")
    end = epoch_seconds("session_end")
    hour_start = F.col("hour") * HOUR
    start_delta = F.struct(
        F.greatest(start, hour_start).alias("second"), F.lit(1).alias("change")
    )
    end_delta = F.struct(
        F.least(end + 1, hour_start + HOUR).alias("second"), F.lit(-1).alias("change")
    )
    return (
        sessions.withColumn(
            "hour",
            F.explode(F.sequence(period_index(start, HOUR), period_index(end, HOUR))),
        )
        .select("hour", F.inline(F.array(start_delta, end_delta)))
        .groupBy("hour", "second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("entered"),
        )
        .withColumn(
            "open", F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
        )
        .groupBy("hour")
        .agg(
            F.sum("entered").alias("open_sessions"),
            F.max("open").alias("peak_sessions"),
            F.timestamp_seconds(
                F.max_by("second", F.struct("open", -F.col("second")))
            ).alias("peak_time"),
        )
        .select(
            F.timestamp_seconds(hour_start).alias("hour_start"),
            "open_sessions",
            "peak_sessions",
            "peak_time",
        )
    )


def _build_fragments_with_type_flags(events: DataFrame, slot_seconds: int) -> DataFrame:
    """Build fragments partitioned by user, flagging those with multiple event types as ``is_mixed``.

    For other fragments, ``kind`` identifies the event type, or is null if there is none. Only distinct rare types
    are aggregated as strings, because Spark would sort all events to compute their min and max type directly.
    """
    slots = fragments(events, slot_seconds, measures=event_type_aggregates())
    rare_type_aggs = F.min("rare_type").alias("least"), F.count("*").alias("rare_types")
    rare_stats = (
        get_rare_types_by_slot(events, slot_seconds)
        .groupBy("user_id", "slot")
        .agg(*rare_type_aggs)
    )
    type_mask = F.coalesce(F.bit_or("type_bits"), F.lit(0))
    min_rare_type = F.min("least")
    type_count = F.bit_count(type_mask) + F.coalesce(F.max("rare_types"), F.lit(0))
    return (
        repartition_by_row_count(
            slots.unionByName(rare_stats, allowMissingColumns=True),
            events.count(),
            "user_id",
        )
        .groupBy("user_id", "slot")
        .agg(
            *(F.max(name).alias(name) for name in ("first_sec", "last_sec", "events")),
            F.when(
                type_count > 0,
                F.struct(type_mask.alias("usual"), min_rare_type.alias("rare")),
            ).alias("kind"),
            (type_count > 1).alias("is_mixed"),
        )
    )


def _with_type_markers(fragments_df: DataFrame, user_window: WindowSpec) -> DataFrame:
    """Add ``typed_since`` and ``mixed_since`` to each fragment.

    These are the latest start times from which the user's fragments, up to and including the current one, contain
    at least one and at least two distinct event types, respectively.
    """
    running_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    prior_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    typed_start = F.when(F.col("kind").isNotNull(), F.col("first_sec"))
    mixed_start = F.when(F.col("is_mixed"), F.col("first_sec")).when(
        F.col("kind") != F.last("kind", ignorenulls=True).over(prior_window),
        F.max(typed_start).over(prior_window),
    )
    return fragments_df.withColumn("mixed_since", mixed_start).withColumns(
        {
            "typed_since": F.max(typed_start).over(running_window),
            "mixed_since": F.max("mixed_since").over(running_window),
        }
    )


def compare_session_timeouts(
    events: DataFrame, gap_minutes: Sequence[int] = (5, 15, 30, 60, 120)
) -> DataFrame:
    """Compute the session count, single-type bounces and session lengths for each inactivity timeout.

    Fragments built for the shortest timeout are valid for all longer ones. They are sorted once, and each
    session's metrics are computed at its last fragment, so additional timeouts need no extra shuffle or sort.
    ``events`` is counted eagerly and scanned again when the result is evaluated.
    """
    gaps = sorted(set(gap_minutes))
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_times = {
        "pause_before": F.col("first_sec") - F.lag("last_sec").over(user_window),
        "pause_after": F.lead("first_sec").over(user_window) - F.col("last_sec"),
    }
    fragments_df = _build_fragments_with_type_flags(
        events, min(gaps) * MINUTE
    ).withColumns(idle_times)

    def build_session_bounds(gap: int) -> Column:
        is_start, is_end = (
            F.coalesce(F.col(name) > gap * MINUTE, F.lit(True)) for name in idle_times
        )
        start = F.max(F.when(is_start, F.col("first_sec"))).over(
            user_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.struct(
            F.lit(gap).alias("gap_minutes"),
            start.alias("start"),
            is_end.alias("closes"),
        )

    is_typed, is_mixed = (
        F.col(marker) >= F.col("start") for marker in ("typed_since", "mixed_since")
    )
    duration = F.when(F.col("closes"), F.col("last_sec") - F.col("start"))
    return (
        _with_type_markers(fragments_df, user_window)
        .withColumn("under_each", F.array(*map(build_session_bounds, gaps)))
        .select(
            "events", "last_sec", "typed_since", "mixed_since", F.inline("under_each")
        )
        .groupBy("gap_minutes")
        .agg(
            F.count_if("closes").alias("sessions"),
            F.count_if(F.col("closes") & is_typed & ~is_mixed.eqNullSafe(True)).alias(
                "bounces"
            ),
            (F.sum("events") / F.count_if("closes")).alias("avg_events"),
            F.avg(duration).alias("avg_duration_sec"),
            F.max(duration).alias("max_duration_sec"),
        )
    )
