"""Nightly pipeline: load sources, build the star schema, revenue aggregates and marts, validate."""

import logging
import time
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from subtally.days import today
from subtally.operators.profiles import control_totals
from subtally.plans import serving, stages
from subtally.sources import (
    Location,
    Snapshot,
    Source,
    StoredSource,
    Transaction,
    Warehouse,
    open_source,
)

log = logging.getLogger(__name__)

# Metadata key holding the latest run's date and its remaining stages.
PROGRESS_KEY = "nightly_run"

RETRY_DELAY_SECONDS = 10


def daily_warehouse_run(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    run_day: date | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
    resume: bool = True,
    database: str | None = None,
) -> DataFrame:
    """Rebuild and publish the whole warehouse, or resume an interrupted run.

    Tables are served to SQL clients in ``database``, a catalog database or a JDBC URL.
    Returns each table's row count and a control total, read back from the published snapshot.
    """
    source = open_source(spark, source)
    snapshot = run(
        source, Warehouse(spark, warehouse), run_day or today(), retry_delay, resume
    )
    if database:
        serving.serve_snapshot(snapshot, database)
    totals = {
        "raw_users": count("country"),
        "raw_subscriptions": count("cancelled_at"),
        "raw_payments": F.sum("amount"),
        "dim_users": count("country"),
        "dim_plans": F.sum("monthly_price"),
        "fact_subscriptions": F.sum("subscription_days"),
        "fact_payments": F.sum("net_amount"),
        "mart_mrr_daily": F.sum("daily_revenue"),
        "mart_churn_monthly": F.sum("churned_subscriptions"),
        "mart_revenue_by_country": F.sum("revenue"),
        "mart_user_cohort": F.sum("total_users"),
    }
    return control_totals(snapshot.table, totals, label="table_name")


def run(
    source: Source,
    warehouse: Warehouse,
    run_day: date,
    retry_delay: float = RETRY_DELAY_SECONDS,
    resume: bool = True,
) -> Snapshot:
    """Commit the stages in order, each reading earlier outputs, and return the final snapshot.

    A failed stage is retried once after ``retry_delay`` seconds. Progress is committed with each
    stage's tables, so an interrupted run for the same day resumes at the first incomplete stage.
    With ``resume=False`` it starts over, which is required after the source has been repaired.
    """

    def load(txn: Transaction) -> None:
        txn.side_by_side(
            lambda: stages.copy_raw_tables(txn, source),
            lambda: stages.seed_plan_dimension(txn, source),
        )

    stage_funcs: dict[str, Callable[[Transaction], object]] = {
        "load": load,
        "star": lambda txn: stages.build_star_schema(
            txn, StoredSource(txn.base), run_day
        ),
        "revenue": lambda txn: stages.build_revenue_aggregates(txn, run_day),
        "marts": lambda txn: stages.build_marts(txn, run_day),
        "check": lambda txn: stages.count_published_rows(txn.base),
    }
    names = list(stage_funcs)
    day = run_day.isoformat()

    def run_stage(stage: str) -> None:
        with warehouse.transaction() as txn:
            stage_funcs[stage](txn)
            txn.notes[PROGRESS_KEY] = {
                "run_day": day,
                "left": names[names.index(stage) + 1 :],
            }

    progress = warehouse.snapshot().notes.get(PROGRESS_KEY, {})
    should_resume = resume and progress.get("run_day") == day and progress["left"]
    for stage in progress["left"] if should_resume else names:
        log.info("run for %s: starting stage %s", day, stage)
        try:
            run_stage(stage)
        except Exception:
            log.exception(
                "stage %s failed; trying again in %s seconds", stage, retry_delay
            )
            time.sleep(retry_delay)
            run_stage(stage)
    return warehouse.snapshot()
