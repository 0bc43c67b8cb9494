"""Conversion metrics: conversion rates, funnel depth and time to purchase."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.columns import flag
from clicktide.functions.times import DAY, epoch_seconds
from clicktide.operators.sessions import (
    SESSION_GAP,
    assign_session_ids,
    session_date,
    build_session_fragments,
    build_session_slots,
    build_session_spans,
    slot_index,
)
from clicktide.operators.skew import join_salted

ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
PURCHASE_FUNNEL = ("view", "click", ADD_TO_CART, "checkout", PURCHASE)


def compute_daily_conversion(
    events: DataFrame, goal: str = PURCHASE, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Compute the daily share of sessions with a ``goal`` event, split by new (first session) and returning users."""
    visitor_kind = F.when(F.col("session_id") == 1, "new").otherwise("returning")
    return (
        build_session_spans(
            events, gap_seconds, sums={"purchases": flag(F.col("event_type") == goal)}
        )
        .groupBy(session_date(), visitor_kind.alias("visitor_kind"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("purchases") > 0).alias("converted_sessions"),
            F.sum("purchases").alias("purchases"),
        )
        .withColumn("conversion_rate", F.col("converted_sessions") / F.col("sessions"))
    )


def compute_funnel_depths(
    events: DataFrame,
    steps: Sequence[str] = PURCHASE_FUNNEL,
    gap_seconds: int = SESSION_GAP,
) -> DataFrame:
    """Compute each session's funnel ``depth``: the number of ``steps`` completed in order.

    Other events may occur between steps, and steps in the same second count as in order. Each slot is
    pre-aggregated into a small transition table from entry depth to exit depth. The tables are then composed
    per session, so a session's events never have to be collected in one partition.
    """
    if not steps or len(set(steps)) != len(steps):
        raise ValueError("a funnel needs one or more distinct steps")
    num_depths = len(steps) + 1
    event_sec = epoch_seconds("event_time")
    step_no = F.array_position(F.array(*map(F.lit, steps)), F.col("event_type"))
    # Encode the epoch second and step as one integer that sorts by both. Cardinality per slot is low.
    encoded_steps = F.sort_array(
        F.collect_set(F.when(step_no > 0, event_sec * num_depths + step_no))
    )

    def advance_depth(depth: Column, encoded_step: Column) -> Column:
        return depth + flag(F.pmod(encoded_step, F.lit(num_depths)) == depth + 1)

    exit_depths = F.array(
        *(
            F.aggregate("hits", F.lit(depth), advance_depth)
            for depth in range(num_depths)
        )
    )
    slots = (
        events.groupBy("user_id", slot_index(gap_seconds).alias("slot"))
        .agg(
            F.min(event_sec).alias("first_sec"),
            F.max(event_sec).alias("last_sec"),
            encoded_steps.alias("hits"),
        )
        .withColumn("exit_depths", exit_depths)
        .drop("hits")
    )
    sorted_slots = F.sort_array(F.collect_list(F.struct("slot", "exit_depths")))
    return (
        assign_session_ids(slots, gap_seconds)
        .groupBy("user_id", "session_id")
        .agg(
            F.aggregate(
                sorted_slots, F.lit(0), lambda depth, slot: slot["exit_depths"][depth]
            ).alias("depth")
        )
    )


def funnel(
    events: DataFrame,
    steps: Sequence[str] = PURCHASE_FUNNEL,
    gap_seconds: int = SESSION_GAP,
) -> DataFrame:
    """Return the number of sessions reaching each funnel step and the conversion rate from the previous step."""
    step_counts = F.array(
        *(F.count_if(F.col("depth") > index) for index in range(len(steps)))
    )
    step_index = F.col("index")
    return (
        compute_funnel_depths(events, steps, gap_seconds)
        .agg(step_counts.alias("reached"))
        .select(
            "reached",
            F.posexplode(F.array(*map(F.lit, steps))).alias("index", "event_type"),
        )
        .select(
            (step_index + 1).alias("step_no"),
            "event_type",
            F.get("reached", step_index).alias("sessions"),
            F.try_divide(
                F.get("reached", step_index), F.get("reached", step_index - 1)
            ).alias("step_rate"),
        )
    )


def first_event_epoch(event_type: str) -> Column:
    """Return an aggregate for the epoch second of the first ``event_type`` event, or null if there is none."""
    return F.min(F.when(F.col("event_type") == event_type, epoch_seconds("event_time")))


def summarize_first_purchases(
    events: DataFrame, goal: str = PURCHASE, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Return the time, sessions and events each converted user took to reach their first ``goal`` event.

    One pass over the events finds the first conversion time, and a second pass counts the events before it.
    """
    user_summary = (
        build_session_fragments(
            events, gap_seconds, measures=[first_event_epoch(goal).alias("goal_sec")]
        )
        .groupBy("user_id")
        .agg(
            F.timestamp_seconds(F.min("first_sec")).alias("first_event"),
            F.timestamp_seconds(F.min("goal_sec")).alias("first_purchase"),
            (F.min("goal_sec") - F.min("first_sec")).alias("seconds_to_purchase"),
            F.min_by("session_id", "goal_sec").alias("purchase_session"),
            F.sum("events").alias("events"),
        )
    )
    return (
        join_salted(
            events.select("user_id", "event_time"),
            user_summary,
            "user_id",
            weight="events",
        )
        .filter(F.col("first_purchase").isNotNull())
        .groupBy(*user_summary.drop("events").columns)
        .agg(
            F.count_if(F.col("event_time") < F.col("first_purchase")).alias(
                "events_before"
            )
        )
    )


def compute_cart_abandonment(
    events: DataFrame, recovery_seconds: int = DAY, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Count add-to-cart sessions, abandoned carts and recovered carts per date.

    A cart is abandoned if the session has no purchase or an item is added after its last purchase. It is recovered
    if the user purchases in a later session, within ``recovery_seconds`` of the end of the abandoning session.
    """

    def last_event_epoch(event_type: str) -> Column:
        return F.max(
            F.when(F.col("event_type") == event_type, epoch_seconds("event_time"))
        )

    measures = [
        last_event_epoch(ADD_TO_CART).alias("cart_sec"),
        last_event_epoch(PURCHASE).alias("emptied_sec"),
        first_event_epoch(PURCHASE).alias("goal_sec"),
    ]
    # Spark recomputes an unbounded following frame for each row, so sort descending and use a preceding frame.
    lookahead = (
        Window.partitionBy("user_id")
        .orderBy(F.desc("session_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_abandoned = F.col("emptied_sec").isNull() | (
        F.col("cart_sec") > F.col("emptied_sec")
    )
    is_recovered = is_abandoned & (
        F.col("next_goal_sec") - F.col("last_sec") <= recovery_seconds
    )
    return (
        build_session_fragments(events, gap_seconds, measures=measures)
        .groupBy("user_id", "session_id")
        .agg(
            F.timestamp_seconds(F.min("first_sec")).alias("session_start"),
            *(
                F.max(name).alias(name)
                for name in ("last_sec", "cart_sec", "emptied_sec")
            ),
            F.min("goal_sec").alias("goal_sec"),
        )
        .withColumn("next_goal_sec", F.min("goal_sec").over(lookahead))
        .filter(F.col("cart_sec").isNotNull())
        .groupBy(session_date())
        .agg(
            F.count("*").alias("cart_sessions"),
            F.count_if(is_abandoned).alias("abandoned"),
            F.count_if(is_recovered).alias("won_back"),
        )
        .withColumn("abandonment_rate", F.col("abandoned") / F.col("cart_sessions"))
        .withColumn("win_back_rate", F.try_divide("won_back", "abandoned"))
    )


def summarize_outcomes_by_entry(
    events: DataFrame, goal: str = PURCHASE, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Return the session count, average duration, bounce rate and conversion rate per entry event type.

    The entry type ignores events with a null type, and ties within a second go to the lexicographically smallest type.
    """
    event_type = F.col("event_type")
    measures = [
        F.min(
            F.when(event_type.isNotNull(), F.struct("first_sec", "event_type"))
        ).alias("entry"),
        F.min(event_type).alias("least_type"),
        F.max(event_type).alias("greatest_type"),
        F.max(flag(event_type == goal)).alias("converted"),
    ]
    return (
        build_session_slots(events, gap_seconds, measures)
        .groupBy("user_id", "session_id")
        .agg(
            (F.max("last_sec") - F.min("first_sec")).alias("session_duration_sec"),
            F.min("entry")["event_type"].alias("entry_type"),
            flag(F.min("least_type") == F.max("greatest_type")).alias("is_bounce"),
            F.max("converted").alias("converted"),
        )
        .groupBy("entry_type")
        .agg(
            F.count("*").alias("sessions"),
            F.avg("session_duration_sec").alias("avg_duration_sec"),
            F.avg("is_bounce").alias("bounce_rate"),
            F.avg("converted").alias("conversion_rate"),
        )
    )
