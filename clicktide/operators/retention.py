"""User retention, lifecycle and time-to-return metrics. Weeks start on Monday."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.columns import sum_or_zero
from clicktide.functions.times import DAY, epoch_seconds, period_index, utc_date
from clicktide.storage import materialize


def _get_active_weeks(events: DataFrame) -> DataFrame:
    week_start = F.next_day(F.date_sub(utc_date("event_time"), 7), "Monday")
    return events.select("user_id", week_start.alias("week")).distinct()


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, with users assigned to cohorts by their first active week."""
    return (
        _get_active_weeks(events)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def compute_weekly_lifecycle(events: DataFrame) -> DataFrame:
    """Count users by lifecycle state for each week (growth accounting).

    An active user is ``new``, ``retained`` from the previous week, or ``revived`` after a longer absence. The weekly
    change in active users is new plus revived minus ``lapsed``. A week with no events still has a row if users
    lapsed in it. The week after the last event is excluded, since it may not have happened yet.
    """
    user_window = Window.partitionBy("user_id").orderBy("week")
    prev_active_week = F.col("earlier")
    next_active_week = F.col("later")
    next_week = F.date_add("week", 7)
    active_state = (
        F.when(prev_active_week.isNull(), "new")
        .when(prev_active_week == F.date_sub("week", 7), "retained")
        .otherwise("revived")
    )
    lapsed_row = F.struct(next_week.alias("week"), F.lit("lapsed").alias("state"))
    states = F.array(
        F.struct("week", active_state.alias("state")),
        F.when(~next_active_week.eqNullSafe(next_week), lapsed_row),
    )
    state = F.col("state")
    return (
        _get_active_weeks(events)
        .withColumns(
            {
                "earlier": F.lag("week").over(user_window),
                "later": F.lead("week").over(user_window),
            }
        )
        .select(F.inline(states))
        .groupBy("week")
        .agg(
            F.count_if(state != "lapsed").alias("active_users"),
            *(
                F.count_if(state == name).alias(f"{name}_users")
                for name in ("new", "retained", "revived", "lapsed")
            ),
        )
        .withColumn(
            "has_happened", F.col("week") < F.max("week").over(Window.partitionBy())
        )
        .filter("has_happened")
        .drop("has_happened")
    )


def compute_return_curve(sessions: DataFrame) -> DataFrame:
    """Estimate the share of sessions whose user returns within ``days_away`` whole days, using Kaplan-Meier.

    A user's last session is right-censored. Dropping it would bias the curve upward, and treating it as churn would
    misclassify recent users, so it stays in the risk set (``absences``) only for as long as it was observed.
    """
    end_sec = epoch_seconds("session_end")
    next_start_sec = F.lead(epoch_seconds("session_start")).over(
        Window.partitionBy("user_id").orderBy("session_start")
    )
    is_censored = F.col("days_away").isNull()
    absence_counts = materialize(
        sessions.withColumn("days_away", period_index(next_start_sec - end_sec, DAY))
        .groupBy("days_away", F.when(is_censored, end_sec).alias("away_since"))
        .count(),
        "absences",
    )
    observed_days = period_index(
        F.lit(absence_counts.agg(F.max("away_since")).first()[0]) - F.col("away_since"),
        DAY,
    )
    survival_probability = F.product(1 - F.col("returns") / F.col("absences")).over(
        Window.orderBy("days_away")
    )
    return (
        absence_counts.groupBy(
            F.coalesce("days_away", observed_days).alias("days_away")
        )
        .agg(
            F.sum("count").alias("absences"),
            sum_or_zero(F.when(~is_censored, F.col("count"))).alias("returns"),
        )
        .withColumn(
            "absences", F.sum("absences").over(Window.orderBy(F.desc("days_away")))
        )
        .withColumn("returned_share", 1 - survival_probability)
    )
