"""Monthly recurring revenue (MRR) at list price, and subscriber transitions between plans.

A subscription is active from its start date (inclusive) to its cancellation date (exclusive). These
operators work on change events and never expand to one row per subscription and day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_sort,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    get,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    size,
    stack,
    struct,
    transform,
    when,
)

from subtally.functions.dates import (
    days_between,
    month_from_number,
    month_number,
    month_start,
)
from subtally.functions.ratios import percent
from subtally.functions.subscriptions import is_running
from subtally.operators.rows import explode_range, latest, total, sum_columns
from subtally.operators.star import with_price


def compute_contracted_mrr(
    subscriptions: DataFrame, plans: DataFrame, run_date: date
) -> DataFrame:
    """Compute the active subscription count and MRR per day and plan."""
    changes = (
        subscriptions.filter(is_running("start_date"))
        .select(
            "plan_type",
            _explode_interval_deltas(col("start_date"), col("cancelled_at"), lit(1)),
        )
        .filter(col("at") <= run_date)
        .groupBy("plan_type", "at")
        .agg(*sum_columns("change"))
    )
    plan_window = Window.partitionBy("plan_type").orderBy("at")
    running_totals = changes.withColumns(
        {
            "running_subscriptions": F.sum("change").over(plan_window),
            "until": coalesce(date_sub(lead("at").over(plan_window), 1), lit(run_date)),
        }
    )
    running_totals = running_totals.filter(col("running_subscriptions") > 0)
    return running_totals.join(plans, "plan_type", "left").select(
        explode_range(col("at"), col("until")).alias("date"),
        "plan_type",
        "running_subscriptions",
        (col("running_subscriptions") * col("monthly_price")).alias("mrr"),
    )


def compute_mrr_movements(
    subscriptions: DataFrame, plans: DataFrame, end_month: date
) -> DataFrame:
    """Compute each month's bridge from opening to closing MRR, by movement type.

    Movements are classified per user, so a plan switch is an expansion or a contraction rather than
    churn plus new MRR. Plans without a positive price contribute no MRR.
    """
    user_changes = (
        _compute_mrr_changes(subscriptions, plans)
        .filter(col("at") <= month_number(end_month))
        .groupBy("user_id", "at")
        .agg(*sum_columns("change"))
    )

    change = col("change")
    user_window = Window.partitionBy("user_id").orderBy("at")
    running_totals = user_changes.withColumns(
        {
            "after": F.sum(change).over(user_window),
            "rises": count_if(change > 0).over(user_window),
        }
    )
    from_zero = col("after") == change
    to_zero = col("after") == 0
    movement_conditions = {
        "new_mrr": from_zero & (col("rises") == 1),
        "returned_mrr": from_zero & (col("rises") > 1),
        "expansion_mrr": ~from_zero & (change > 0),
        "contraction_mrr": ~to_zero & (change < 0),
        "churned_mrr": to_zero,
    }
    movements = running_totals.groupBy("at").agg(
        *(
            total(when(condition, F.abs(change))).alias(name)
            for name, condition in movement_conditions.items()
        ),
        *sum_columns("change"),
    )

    # Carry each net change forward to all later months, which also fills months without movements.
    carried_forward = movements.withColumn(
        "number", explode_range(col("at"), month_number(end_month))
    )
    is_movement_month = col("number") == col("at")
    return carried_forward.groupBy(month_from_number("number").alias("month")).agg(
        total(when(~is_movement_month, change)).alias("opening_mrr"),
        *(
            total(when(is_movement_month, col(name))).alias(name)
            for name in movement_conditions
        ),
        total(change).alias("closing_mrr"),
    )


def compute_revenue_retention(
    subscriptions: DataFrame,
    plans: DataFrame,
    end_month: date,
    lookback_months: int = 12,
) -> DataFrame:
    """Compute monthly net and gross retention for users who had MRR ``lookback_months`` earlier.

    Net retention lets expansion offset losses; gross retention caps each user at their earlier MRR.
    The earlier MRR is derived by shifting the user's changes forward by ``lookback_months``.
    """
    change_month = col("at")
    change = col("change")
    zero = lit(0)
    stacked_changes = stack(
        lit(2), change_month, change, zero, change_month + lookback_months, zero, change
    )
    user_window = Window.partitionBy("user_id").orderBy("at")
    mrr_intervals = (
        _compute_mrr_changes(subscriptions, plans)
        .select("user_id", stacked_changes.alias("at", "mrr_now", "mrr_then"))
        .filter(change_month <= month_number(end_month))
        .groupBy("user_id", "at")
        .agg(*sum_columns("mrr_now", "mrr_then"))
        .withColumns(
            {name: F.sum(name).over(user_window) for name in ("mrr_now", "mrr_then")}
        )
        .withColumn(
            "until",
            coalesce(lead(change_month).over(user_window) - 1, month_number(end_month)),
        )
        .filter(col("mrr_then") > 0)
        .withColumns({"users_then": lit(1), "mrr_kept": least("mrr_now", "mrr_then")})
    )
    sums = sum_columns("users_then", "mrr_then", "mrr_now", "mrr_kept")
    return (
        mrr_intervals.groupBy("at", "until")
        .agg(*sums)
        .withColumn("number", explode_range(change_month, col("until")))
        .groupBy(month_from_number("number").alias("month"))
        .agg(*sums)
        .withColumn("net_retention_pct", percent("mrr_now", "mrr_then"))
        .withColumn("gross_retention_pct", percent("mrr_kept", "mrr_then"))
    )


def compute_winbacks(
    subscriptions: DataFrame, end_date: date, within_days: int = 90
) -> DataFrame:
    """Count lapses per month, and how many were won back in at most ``within_days`` days.

    A user lapses when they have no active subscription left; a same-day plan switch does not count.
    Lapses too close to ``end_date`` to have a full observation period are excluded.
    """
    user_window = Window.partitionBy("user_id").orderBy("at")
    days_to_next_change = days_between("at", lead("at").over(user_window))
    return (
        subscriptions.filter(is_running("start_date") & isnotnull("user_id"))
        .select(
            "user_id",
            _explode_interval_deltas(col("start_date"), col("cancelled_at"), lit(1)),
        )
        .filter(col("at") <= end_date)
        .groupBy("user_id", "at")
        .agg(*sum_columns("change"))
        .withColumns(
            {"running": F.sum("change").over(user_window), "away": days_to_next_change}
        )
        .filter((col("running") == 0) & (days_between("at", end_date) >= within_days))
        .withColumn("away", when(col("away") <= within_days, col("away")))
        .groupBy(month_start("at").alias("month"))
        .agg(
            count("*").alias("lapses"),
            count("away").alias("returns"),
            percent(count("away"), count("*")).alias("return_rate_pct"),
            avg("away").alias("avg_days_away"),
        )
    )


def plan_moves(subscriptions: DataFrame, end_month: date) -> DataFrame:
    """Count user transitions from ``state`` to ``next_state`` between consecutive month ends.

    A user's state is the plan of their latest active subscription, or null if they have none.
    Self-transition rows also hold the state's ``current_users`` at the end of ``end_month``.
    """
    cutoff_month = month_number(end_month) + 1
    intervals = subscriptions.dropna(subset="user_id").select(
        "user_id",
        month_number("start_date").alias("first"),
        least(_end_month(), cutoff_month).alias("end"),
        "start_date",
        "subscription_id",
        "plan_type",
    )
    # Of a user's subscriptions with the same month range, only the latest can determine the state.
    # Deduplicating bounds each user's collected list by the number of distinct month ranges.
    intervals = latest(
        intervals.filter(col("first") < cutoff_month),
        keys=["user_id", "first", "end"],
        order=["start_date", "subscription_id"],
    )
    interval = struct("start_date", "subscription_id", "plan_type", "first", "end")
    user_intervals = intervals.groupBy("user_id").agg(
        collect_list(interval).alias("spans")
    )

    boundaries = array_sort(
        array_union("spans.first", array_append("spans.end", cutoff_month))
    )
    user_states = user_intervals.withColumn("turns", boundaries).select(
        "turns", transform("turns", _plan_in_month).alias("states")
    )
    index = col("place")
    next_boundary = get("turns", col("place") + 1)
    interval_totals = (
        user_states.withColumn("place", explode_range(lit(0), size("turns") - 2))
        .groupBy(
            get("states", index).alias("state"),
            get("states", index + 1).alias("then"),
            (next_boundary < cutoff_month).alias("ended"),
        )
        .agg(
            count("*").alias("spells"),
            F.sum(next_boundary - get("turns", index) - 1).alias("stays"),
        )
    )

    has_ended = col("ended")
    interval_count = col("spells")
    self_transition = (col("state"), col("stays"), when(~has_ended, interval_count))
    boundary_transition = (col("then"), when(has_ended, interval_count), lit(None))
    transitions = stack(lit(2), *self_transition, *boundary_transition).alias(
        "next_state", "moves", "current_users"
    )
    return (
        interval_totals.select("state", transitions)
        .dropna(subset="moves")
        .groupBy("state", "next_state")
        .agg(*sum_columns("moves", "current_users"))
    )


def _compute_mrr_changes(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each subscription's ``change`` to its user's month-end MRR, with the month in ``at``."""
    priced = with_price(subscriptions.dropna(subset="user_id"), plans)
    price = greatest("monthly_price", lit(0))
    return priced.select(
        "user_id",
        _explode_interval_deltas(month_number("start_date"), _end_month(), price),
    )


def _end_month() -> Column:
    """Return the first month a subscription is inactive at month end, or null if not cancelled."""
    end_date = greatest("cancelled_at", "start_date")
    return when(col("cancelled_at").isNotNull(), month_number(end_date))


def _explode_interval_deltas(start: Column, end: Column, delta: Column) -> Column:
    """Emit two (``at``, ``change``) rows: ``delta`` at the start and ``-delta`` at the end."""
    return stack(lit(2), start, delta, end, -delta).alias("at", "change")


def _plan_in_month(month: Column) -> Column:
    active_intervals = F.filter(
        "spans",
        lambda interval: (interval["first"] <= month) & (month < interval["end"]),
    )
    return array_max(active_intervals)["plan_type"]
