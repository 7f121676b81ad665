"""Test payment export loading. All lines, including the malformed ones, are synthetic."""

import json
import logging
import re
from datetime import date, timedelta
from decimal import Decimal

from subtally.plans import loads
from subtally.sources import Warehouse
from tests.support import line, read_tables, collect_rows, sorted_rows

VALID_JSON_FIELDS = (
    '"payment_id":1,"subscription_id":2.0,"amount":3,"payment_date":"2025-06-01"'
)

JSON_VALUES = [
    *("null", "true", "[1]", '{"a":1}', '"7"', '""', '"true"', '"null"', '"\\u00e9 "'),
    *(
        "0",
        "-0.0",
        "-1",
        "123.0",
        "123.5",
        "1000.00",
        "1e3",
        "1.5E1",
        "1.25e1",
        "1e-30",
        "1e999",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "1" + "0" * 40,
    ),
    *(
        "9223372036854775807.0",
        "9007199254740993.0",
        "9.007199254740993e15",
        "1e18",
        "1e19",
    ),
    *(
        "9.223372036854775807e18",
        "9007199254740993.5e0",
        "1.0000000000000000000000000001",
    ),
    *("2e-29000", "-0.01E-999999999", "0e-400", "0.0e7", "100e-2"),
    *(
        "86399999",
        "-62135596800000",
        "-62135596800001",
        "253402300799999",
        "253402300800000",
    ),
    *('"2024-02-29"', '"2025-02-29"', '"2025-06-01T23:00:00-08:00"', '"2025-06-015"'),
    *('"0000-01-01"', '"0001-01-01"', '"9999-12-31"', '"1582-10-10"', '"2025-6-1"'),
    *('" 2025-06-01"', '"17/05/2025"', '"２０２５-06-01"', '"2025-13-01"'),
    *(
        "1.00000000000000001e0",
        f"1.{'0' * 40}1",
        f"1.{'0' * 5000}",
        "7" * 1200,
        "1e+0002",
    ),
    *(
        '{"a":1,"a":2}',
        '{"amount":1e-3}',
        "[" * 1100 + "]" * 1100,
        "[ ]",
        '[{ },{"a":[1, 2]} ]',
    ),
    *(
        "[1,]",
        "[1}",
        '{"a"}',
        '{"a":1,}',
        "[1 2]",
        "{1:2}",
        '["a":1]',
        "nullx",
        "1e",
        "-",
    ),
    *("NaN", "Infinity", "01", "+1", "1.", ".5", "'x'", '"a\tb"', '"\\q"', "TRUE", ""),
]
PAYLOAD_SUFFIXES = ["", " \r\n\t", " x", "}", "]", ",", ",0]", ",{}", "{}", "//"]
FIELDS = [
    "payment_id",
    "subscription_id",
    "amount",
    "payment_date",
    "status",
    "refund_flag",
]

PAYLOADS = [
    *(
        f'{{{VALID_JSON_FIELDS},"{field}":{value}}}'
        for field in (*FIELDS, "memo", "Amount")
        for value in JSON_VALUES
    ),
    *(f"{{{VALID_JSON_FIELDS}}}{suffix}" for suffix in PAYLOAD_SUFFIXES),
    *(
        f"{{{VALID_JSON_FIELDS}}}"[:length]
        for length in range(len(VALID_JSON_FIELDS) + 2)
    ),
    *(
        None,
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        f"[{{{VALID_JSON_FIELDS}}}]",
        f" \n{{{VALID_JSON_FIELDS}}}",
        f"{{{VALID_JSON_FIELDS},}}",
    ),
    '{"payment_id":1,"amount":3,"payment_date":0}',
    f'{{{VALID_JSON_FIELDS},"amount":0e0,"memo":{{"amount":1e-3}}}}',
    f'{{"amount":{{"a":1,"a":2}},{VALID_JSON_FIELDS}}}',
    f'{{ {VALID_JSON_FIELDS} , "\\u0061mount" : 4 }}',
    f'{{"payment_id":"x","amount":null,{VALID_JSON_FIELDS},"_unreadable":"x","memo":"{"]}" * 50_000}"}}',
]


def parse_with_reference(payload: str | None) -> tuple:
    """Return the expected verdict and field values using Python's JSON parser and exact decimals."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_long(value) -> int | None:
        in_range = isinstance(value, Decimal) and -(2**63) <= value < 2**63
        return int(value) if in_range and value == int(value) else None

    def parse_date(value) -> date | None:
        try:
            if isinstance(value, str) and re.match(
                r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value
            ):
                return date.fromisoformat(value[:10])
            return date(1970, 1, 1) + timedelta(parse_long(value) // 86_400_000)
        except (TypeError, ValueError, OverflowError):
            return None

    try:
        record = json.loads(
            payload,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=reject_constant,
        )
        payment_id, subscription_id, amount, payment_date, status, refund_flag = map(
            record.get, FIELDS
        )
    except (TypeError, ValueError, AttributeError):
        return ("malformed", *[None] * 6)
    errors = {
        "bad_id": parse_long(payment_id) is None
        or (subscription_id is not None and parse_long(subscription_id) is None),
        "bad_amount": parse_long(amount) is None,
        "bad_date": parse_date(payment_date) is None,
    }
    for verdict in filter(errors.get, errors):
        return (verdict, *[None] * 6)
    status = status if isinstance(status, str) else None
    refund_flag = refund_flag if isinstance(refund_flag, bool) else None
    return (
        "ok",
        parse_long(payment_id),
        parse_long(subscription_id),
        parse_long(amount),
        parse_date(payment_date),
        status,
        refund_flag,
    )


def test_edge_case_payloads_match_reference_parser(spark, tables):
    lines = [line(line_id, payload=payload) for line_id, payload in enumerate(PAYLOADS)]
    actual = sorted_rows(
        loads.load_payment_exports(spark, tables(payment_exports=lines))
    )
    assert len(actual) == len(PAYLOADS)
    mismatches = {
        payload: row
        for payload, row in zip(PAYLOADS, actual)
        if row[1:] != parse_with_reference(payload)
    }
    assert not mismatches


def test_sample_lines_are_stored_or_quarantined(spark, medium, root, caplog):
    caplog.set_level(logging.INFO, "subtally.plans")
    lines = read_tables(medium, "payment_exports")["payment_exports"]
    payloads = {row["line_id"]: row["payload"] for row in lines}
    expected = [
        (line_id, *parse_with_reference(payloads[line_id]))
        for line_id in sorted(payloads)
    ]
    assert sorted_rows(loads.load_payment_exports(spark, medium, root)) == expected

    snapshot = Warehouse(spark, root).snapshot()
    accepted = [
        (line_id, *values) for line_id, verdict, *values in expected if verdict == "ok"
    ]
    rejected = {
        (line_id, payloads[line_id], verdict)
        for line_id, verdict, *_ in expected
        if verdict != "ok"
    }
    assert (
        sorted_rows(snapshot.table("exported_payments"), "line_id", *FIELDS) == accepted
    )
    assert (
        set(
            collect_rows(
                snapshot.table("rejected_lines"), "line_id", "payload", "verdict"
            )
        )
        == rejected
    )
    assert caplog.messages == [
        f"accepted {len(accepted)} lines and rejected {len(rejected)}"
    ]
