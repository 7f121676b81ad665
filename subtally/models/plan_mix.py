"""Plan mix projection based on observed transition probabilities between plans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from subtally.operators.rows import union_all
from subtally.session import materialise


def project_plan_mix(transitions: DataFrame, months: int = 12) -> DataFrame:
    """Project the expected users in each state of ``recurring.plan_moves`` with a Markov chain.

    A state with no observed outgoing transitions is treated as absorbing.
    """
    state_total = F.sum("moves").over(Window.partitionBy("state"))
    chain = transitions.withColumn(
        "chance", coalesce(try_divide("moves", state_total), lit(1.0))
    )
    chain = materialise(chain, "plan-moves")
    plan_mix = chain.filter(col("state").eqNullSafe(col("next_state"))).select(
        col("state").alias("plan_type"), col("current_users").alias("expected_users")
    )
    projections = []
    for months_ahead in range(1, months + 1):
        next_mix = (
            plan_mix.join(chain, col("plan_type").eqNullSafe(col("state")))
            .groupBy(
                lit(months_ahead).alias("months_ahead"),
                col("next_state").alias("plan_type"),
            )
            .agg(F.sum(col("expected_users") * col("chance")).alias("expected_users"))
        )
        plan_mix = materialise(next_mix, "plan-mix")
        projections.append(plan_mix)
    return union_all(projections)
