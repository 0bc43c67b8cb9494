"""Detect hourly traffic anomalies such as outages, broken tracking, campaigns and attacks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.columns import sum_or_zero
from clicktide.functions.times import DAY, HOUR, epoch_seconds, period_index

HOURS_PER_DAY = DAY // HOUR
# Minimum number of prior days required for a baseline.
MIN_BASELINE_DAYS = 3


def _compute_hourly_traffic(events: DataFrame, fill_days: int) -> DataFrame:
    """Count users and events per hour through the hour of the last event, zero-filling empty hours.

    Only days with events and the following ``fill_days`` are included, so an outlier timestamp cannot add decades.
    """
    hour_no = F.col("hour_no")
    hourly_counts = events.groupBy(
        period_index(epoch_seconds("event_time"), HOUR).alias("busy_hour")
    ).agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("events"))
    day_start_hour = period_index("busy_hour", HOURS_PER_DAY) * HOURS_PER_DAY
    hour_range = F.sequence(
        day_start_hour, day_start_hour + (fill_days + 1) * HOURS_PER_DAY - 1
    )
    is_same_hour = F.col("busy_hour") == hour_no
    return (
        hourly_counts.withColumn("hour_no", F.explode(hour_range))
        .groupBy("hour_no")
        .agg(
            *(
                sum_or_zero(F.when(is_same_hour, F.col(name))).alias(name)
                for name in ("users", "events")
            )
        )
        .withColumn(
            "last_hour",
            F.max(F.when(F.col("events") > 0, hour_no)).over(Window.partitionBy()),
        )
        .filter(hour_no <= F.col("last_hour"))
        .withColumns(
            {
                "day": period_index(hour_no, HOURS_PER_DAY),
                "hour": F.pmod(hour_no, F.lit(HOURS_PER_DAY)),
            }
        )
    )


def detect_traffic_anomalies(
    events: DataFrame, baseline_days: int = 7, threshold: float = 4.0
) -> DataFrame:
    """Compare hourly user counts with the same hour's median on prior days, adding a ``score`` and a ``finding``.

    Counting users instead of events prevents one high-volume client from triggering an alert. The count is modelled
    as Poisson, so its square root has a standard deviation of about 0.5 at any volume; the score is the deviation
    from the median in those units. An absolute score of at least ``threshold`` is a ``spike`` or a ``dip``. The last
    three columns are null until a baseline exists. Days without events are scored; hours after the last event are not.
    """
    baseline_window = (
        Window.partitionBy("hour").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    has_baseline = F.count("*").over(baseline_window) >= MIN_BASELINE_DAYS
    score = 2 * (F.sqrt("users") - F.sqrt("usual_users"))
    return (
        _compute_hourly_traffic(events, baseline_days)
        .withColumn(
            "usual_users",
            F.when(has_baseline, F.percentile("users", 0.5).over(baseline_window)),
        )
        .select(
            F.timestamp_seconds(F.col("day") * DAY + F.col("hour") * HOUR).alias(
                "hour_start"
            ),
            "events",
            "users",
            "usual_users",
            score.alias("score"),
            F.when(score >= threshold, "spike")
            .when(score <= -threshold, "dip")
            .alias("finding"),
        )
    )
