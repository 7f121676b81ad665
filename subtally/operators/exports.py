"""Parsing and validation of payments exported as JSON Lines.

JSON has no date type, and exporters often serialise dates as epoch milliseconds and nullable ids
as floats such as 123.0. Both are converted back here; ambiguous values are rejected.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from subtally.functions import json_values as json
from subtally.sources.schemas import SCHEMAS, TEXT, columns

PAYMENT_FIELDS = (
    "payment_id",
    "subscription_id",
    "amount",
    "payment_date",
    "status",
    "refund_flag",
)
FIELD_PARSERS = (
    json.as_whole,
    json.as_whole,
    json.as_whole,
    json.as_date,
    json.as_text,
    json.as_flag,
)

OK = "ok"


def validate_export_lines(exports: DataFrame) -> DataFrame:
    """Validate each line, adding a ``verdict`` and, if it is 'ok', the parsed payment fields.

    A line that is not a single JSON object is 'malformed'. Otherwise the verdict reports the first
    failed check: 'bad_id', 'bad_amount' or 'bad_date'. Of the validated fields, only
    ``subscription_id`` is optional.
    """
    result_fields = [
        *columns(verdict=TEXT),
        *(SCHEMAS["payments"][name] for name in PAYMENT_FIELDS),
    ]
    result_type = pa.struct(to_arrow_schema(StructType(result_fields)))
    schema = StructType([*exports.schema, *result_fields])

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array(
                map(_validate_payload, batch["payload"].to_pylist()), result_type
            )
            yield pa.record_batch(batch.columns + results.flatten(), schema.names)

    return exports.mapInArrow(validate_batches, schema)


def _validate_payload(payload: str | None) -> dict:
    if (raw_fields := json.members(payload or "")) is None:
        return {"verdict": "malformed"}
    payment = {
        name: parse(raw_fields.get(name, "null"))
        for name, parse in zip(PAYMENT_FIELDS, FIELD_PARSERS)
    }
    has_subscription_id = raw_fields.get("subscription_id", "null") != "null"
    if payment["payment_id"] is None or (
        has_subscription_id and payment["subscription_id"] is None
    ):
        return {"verdict": "bad_id"}
    if payment["amount"] is None:
        return {"verdict": "bad_amount"}
    if payment["payment_date"] is None:
        return {"verdict": "bad_date"}
    return {"verdict": OK, **payment}
