"""Price realisation: charged amounts compared with the list price on the payment date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, max_by, struct, try_divide, when

from subtally.functions.dates import month_start
from subtally.operators.rows import total
from subtally.operators.skew import join_dimension
from subtally.operators.star import filter_paid_payments


def compute_price_realisation(
    payments: DataFrame, subscriptions: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Aggregate paid amounts, discounts and overcharges per month and plan.

    If several ``price_history`` periods cover a payment date, the latest ``valid_from`` applies,
    with ties broken by the highest ``price_id``. Payments without a list price affect only the
    counts. Payments are pre-aggregated by plan, date and amount, so each group needs one lookup.
    """
    group_keys = ("plan_type", "payment_date", "amount")
    plans = subscriptions.select("subscription_id", "plan_type")
    paid = join_dimension(
        filter_paid_payments(payments), plans, "subscription_id", spread_by="payment_id"
    )
    payment_counts = paid.groupBy(*group_keys).count()

    payment_date, count, amount, price = map(
        col, ("payment_date", "count", "amount", "price")
    )
    is_effective = (col("valid_from") <= payment_date) & (
        isnull("valid_to") | (col("valid_to") > payment_date)
    )
    precedence = when(is_effective, struct("valid_from", "price_id"))
    return (
        join_dimension(
            payment_counts,
            price_history,
            "plan_type",
            spread_by="payment_date",
            how="left",
        )
        .groupBy(*group_keys, "count")
        .agg(max_by("monthly_price", precedence).alias("price"))
        .groupBy(month_start(payment_date).alias("month"), "plan_type")
        .agg(
            total(count).alias("payment_count"),
            total(when(price.isNull(), count)).alias("unpriced_count"),
            total(count * price).alias("list_amount"),
            total(when(price.isNotNull(), count * amount)).alias("charged_amount"),
            total(when(amount < price, count * (price - amount))).alias(
                "discount_amount"
            ),
            total(when(amount > price, count * (amount - price))).alias(
                "overcharge_amount"
            ),
        )
        .withColumn(
            "realisation_pct", try_divide(100.0 * col("charged_amount"), "list_amount")
        )
    )
