"""Per-user net revenue prediction, based on the renewals due within the forecast horizon."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, dayofmonth, exp, when

from subtally.functions.dates import days_between, month_number
from subtally.functions.payments import is_paid, net_amount
from subtally.functions.subscriptions import is_running
from subtally.models.regression import fit_revenue
from subtally.models.snapshots import smoothed_failure_rate, build_snapshots
from subtally.operators.rows import total
from subtally.operators.star import with_price
from subtally.session import materialise

# The model's features, with the coefficients to assume when there is no history.
PRIOR_COEFFICIENTS = {
    "due_at_usual_amount": 0.5,
    "due_at_list_price": 0.5,
    "due_from_unreliable": 0.0,
    "due_from_young": 0.0,
    "metered_revenue": 1.0,
}


def predict_user_revenue(
    users: DataFrame,
    subscriptions: DataFrame,
    payments: DataFrame,
    plans: DataFrame,
    cutoff: date,
    horizon_days: int = 90,
) -> DataFrame:
    """Return ``predicted_revenue`` and ``actual_revenue`` for each user signed up by ``cutoff``.

    The model is trained on every complete horizon between the earliest start and the cutoff.
    """
    priced = with_price(subscriptions.dropna(subset="user_id"), plans)
    features = _build_revenue_features(horizon_days)
    known_revenue = when(col("start_date") <= cutoff, col("coming.revenue"))
    metrics = {
        "usual_amount": avg("amount"),
        "paid": count_if(is_paid()),
        "revenue": F.sum(when(is_paid(), net_amount())),
    }
    per_user = (
        build_snapshots(priced, payments, cutoff, horizon_days, **metrics)
        .groupBy("user_id", "day")
        .agg(
            *(
                F.sum(when(is_running("day"), features[name])).alias(name)
                for name in features
            ),
            total(known_revenue).alias("known_revenue"),
            total("coming.revenue").alias("actual_revenue"),
        )
    )
    per_user = materialise(per_user, "user-values")

    examples = per_user.filter(col("day") < cutoff).dropna("all", subset=list(features))
    prediction = fit_revenue(examples.fillna(0), PRIOR_COEFFICIENTS, "known_revenue")
    return (
        users.filter(col("signup_date") <= cutoff)
        .join(per_user.filter(col("day") == cutoff), "user_id", "left")
        .fillna(0)
        .select("user_id", "actual_revenue", prediction.alias("predicted_revenue"))
    )


def _build_revenue_features(horizon_days: int) -> dict[str, Column]:
    """Build features for a running subscription, treating it as metered if paid more than weekly."""

    def last_renewal_month(day: Column) -> Column:
        return month_number(day) - (dayofmonth(day) < dayofmonth("start_date")).cast(
            "int"
        )

    is_metered = (col("recent.paid") > horizon_days / 7).eqNullSafe(True)
    day = col("day")
    renewals = when(
        ~is_metered, last_renewal_month(day + horizon_days) - last_renewal_month(day)
    )
    amount_due = renewals * coalesce("recent.usual_amount", "monthly_price")
    return {
        "due_at_usual_amount": amount_due,
        "due_at_list_price": renewals
        * coalesce("monthly_price", "recent.usual_amount"),
        "due_from_unreliable": amount_due * smoothed_failure_rate(),
        "due_from_young": amount_due * exp(-days_between("start_date", "day") / 180),
        "metered_revenue": when(is_metered, col("recent.revenue")),
    }
