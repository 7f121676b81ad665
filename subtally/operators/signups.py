"""Validate signup forms against the operational tables' constraints and assign surrogate keys."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, length, lit, when

from subtally.functions.dates import utc_now
from subtally.functions.subscriptions import ACTIVE
from subtally.operators.rows import assign_surrogate_keys
from subtally.sources.schemas import SCHEMAS

ACCEPTED = "accepted"

# Maximum length, in characters, of each text column in the operational tables.
MAX_LENGTHS = {"email": 255, "country": 10, "marketing_channel": 50, "plan_type": 50}


def process_signup_forms(
    forms: DataFrame, users: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Validate deduplicated ``forms``, adding a ``verdict`` and the columns needed for insertion.

    An accepted form gets a ``user_id`` and, if it specifies a plan, a ``subscription_id``. Only
    forms the tables cannot store are rejected; unknown plans and duplicate emails are accepted.
    """
    is_too_long = reduce(
        or_, (length(name) > max_length for name, max_length in MAX_LENGTHS.items())
    )
    verdict = (
        when(isnull("email") | isnull("signup_date"), "missing_value")
        .when(is_too_long, "too_long")
        .otherwise(ACCEPTED)
    )
    is_accepted = col("verdict") == ACCEPTED
    has_subscription = is_accepted & col("plan_type").isNotNull()
    validated = forms.withColumn("verdict", verdict)
    validated = assign_surrogate_keys(
        validated, "user_id", users, unique_by="signup_id", wanted=is_accepted
    )
    validated = assign_surrogate_keys(
        validated,
        "subscription_id",
        subscriptions,
        "signup_id",
        wanted=has_subscription,
    )
    return validated.withColumns(
        {
            "start_date": when(has_subscription, col("signup_date")),
            "status": when(has_subscription, ACTIVE),
            "cancelled_at": lit(None).cast("date"),
            "created_at": utc_now(),
        }
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the forms ``process_signup_forms`` rejected, with their input columns and verdict."""
    return validated.filter(col("verdict") != ACCEPTED).select(
        *SCHEMAS["signups"].names, "verdict"
    )
