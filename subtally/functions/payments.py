"""Column expressions for payment status and refunds. All string comparisons are exact."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# SUCCESS and FAILED are stored statuses; REFUNDED is only an outcome reported by the provider.
SUCCESS = "success"
FAILED = "failed"
REFUNDED = "refunded"
OUTCOMES = (SUCCESS, FAILED, REFUNDED)


def is_paid() -> Column:
    """Check whether the charge succeeded. Refunded payments still count as paid."""
    return col("status") == SUCCESS


def is_failed() -> Column:
    """Check whether the charge was declined."""
    return col("status") == FAILED


def is_refunded() -> Column:
    """Check whether the refund flag is set, treating null as false."""
    return col("refund_flag").eqNullSafe(True)


def net_amount() -> Column:
    """Return the payment amount, negated for refunds.

    A refund is recorded by flagging the original charge, not by adding a row. Its net amount is
    therefore ``-amount`` rather than zero, and all revenue metrics follow this convention.
    """
    return when(is_refunded(), -col("amount")).otherwise(col("amount"))


def has_known_outcome() -> Column:
    """Check whether a provider message's outcome is in ``OUTCOMES``. Never null."""
    return col("outcome").isin(*OUTCOMES).eqNullSafe(True)


def outcome_to_payment_columns() -> list[Column]:
    """Map a provider's ``outcome`` to the ``status`` and ``refund_flag`` columns.

    A refund is stored as a success with the flag set. Any other outcome, including null, is
    passed through as the status.
    """
    refunded = col("outcome").eqNullSafe(REFUNDED)
    status = when(refunded, SUCCESS).otherwise(col("outcome"))
    return [status.alias("status"), refunded.alias("refund_flag")]
