"""The user dimension over time, from the user rows that nightly pulls append."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from subtally.functions.dates import ntz_epoch_seconds
from subtally.operators.rows import latest
from subtally.operators.skew import with_range_bucket
from subtally.operators.star import USER_ATTRIBUTES

# A later pull outranks an earlier one, whichever of them arrived first.
EXTRACT_ORDER = ("extracted_at", "extract_id")


def get_latest_extracts(extracts: DataFrame) -> DataFrame:
    """Each user's newest extract."""
    return latest(extracts, ["user_id"], EXTRACT_ORDER)


def classify_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """The dimension ``after`` a merge, each user marked 'inserted', 'updated' or 'unchanged'."""
    values = struct(*USER_ATTRIBUTES)
    action = (
        when(isnull("before"), "inserted")
        .when(col("before") == values, "unchanged")
        .otherwise("updated")
    )
    compared = after.join(
        before.select("user_id", values.alias("before")), "user_id", "left"
    )
    return compared.select("user_id", *USER_ATTRIBUTES, action.alias("action"))


def versions(extracts: DataFrame) -> DataFrame:
    """One row per user and spell of unchanged values, valid from its first pull to the next spell.

    Time is cut into stretches. Changes are found within each stretch of a user, and the stretches
    are then linked through one row each, so a user with very many extracts fills no single task.
    """
    extracts = with_range_bucket(extracts, ntz_epoch_seconds("extracted_at"))
    pulls = latest(extracts, ["user_id", "extracted_at"], order=["extract_id"]).select(
        "user_id",
        # A key that cannot be null lets both sides of the join below share their work.
        coalesce(col("stretch").cast("int"), lit(0)).alias("stretch"),
        col("extracted_at").alias("valid_from"),
        struct(*USER_ATTRIBUTES).alias("values"),
    )
    stretch = Window.partitionBy("user_id", "stretch").orderBy("valid_from")
    whole = stretch.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spells = (
        pulls.withColumn(
            "is_repeat", col("values").eqNullSafe(lag("values").over(stretch))
        )
        .filter(~col("is_repeat"))
        .withColumns(
            {
                "nth": row_number().over(stretch),
                "next_within": lead("valid_from").over(stretch),
                "spells_within": count("*").over(whole),
                "closing_values": last("values").over(whole),
            }
        )
    )
    version = col("versions_before") + col("nth") - col("carried_over")
    return (
        spells.join(
            _link_history_chunks(spells.filter(col("nth") == 1)), ["user_id", "stretch"]
        )
        .filter(col("nth") > col("carried_over"))
        .select(
            "user_id",
            version.cast("int").alias("version"),
            "values.*",
            "valid_from",
            coalesce("next_within", "next_after").alias("valid_to"),
        )
    )


def _link_history_chunks(first_spells: DataFrame) -> DataFrame:
    """What each stretch of a user needs to know of the others, from the first spell of each.

    ``carried_over`` is 1 if that spell only continues the version of the stretch before, else 0.
    """
    user = Window.partitionBy("user_id")
    earlier = user.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    later = user.orderBy(desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    continues = col("values").eqNullSafe(
        lag("closing_values").over(user.orderBy("stretch"))
    )
    carried_over = col("carried_over")
    opened = col("spells_within") - carried_over
    first_change = when(carried_over == 0, col("valid_from")).otherwise(
        col("next_within")
    )
    return first_spells.withColumn("carried_over", continues.cast("int")).select(
        "user_id",
        "stretch",
        "carried_over",
        coalesce(F.sum(opened).over(earlier), lit(0)).alias("versions_before"),
        F.min(first_change).over(later).alias("next_after"),
    )
