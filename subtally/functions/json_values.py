"""Strict JSON parsing without precision loss, for use inside Spark tasks.

Spark's built-in parser rounds long numbers, ignores content after the first object, and rejects
valid JSON with deep nesting or duplicate keys. Here values stay raw text until their type is known.
"""

import json
import re
from datetime import date

MILLISECONDS_PER_DAY = 86_400_000
EPOCH_ORDINAL = date(1970, 1, 1).toordinal()

# RFC 8259 grammar. For a non-empty array or object, only the opening bracket is matched.
WHITESPACE = r"[ \t\r\n]*+"
STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER = r"(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([+-]?)([0-9]++))?"
EMPTY_CONTAINER = rf"\{{{WHITESPACE}}}|\[{WHITESPACE}]"
VALUE = rf"{WHITESPACE}(?P<value>{STRING}|{NUMBER}|true|false|null|{EMPTY_CONTAINER}|[{{\[]){WHITESPACE}"

CLOSING_BRACKETS = {"{": "}", "[": "]"}
ENTRY_RE_BY_CLOSING_BRACKET = {
    "}": re.compile(rf"{WHITESPACE}(?P<name>{STRING}){WHITESPACE}:{VALUE}"),
    "]": re.compile(VALUE),
}
WHITESPACE_RE = re.compile(WHITESPACE)
NUMBER_RE = re.compile(NUMBER)
DATE_PREFIX_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def members(text: str) -> dict[str, str] | None:
    """Map each top-level key to its last raw value; None unless ``text`` is exactly one object."""
    values, bracket_stack = {}, []
    match = (
        ENTRY_RE_BY_CLOSING_BRACKET["]"].match(text)
        if text.lstrip().startswith("{")
        else None
    )
    while match:
        value, pos = match["value"], match.end()
        if len(bracket_stack) == 1:
            values[as_text(match["name"])] = value
        if value in CLOSING_BRACKETS:
            bracket_stack.append(CLOSING_BRACKETS[value])
        else:
            while bracket_stack and text.startswith(bracket_stack[-1], pos):
                bracket_stack.pop()
                pos = WHITESPACE_RE.match(text, pos + 1).end()
            if not bracket_stack or not text.startswith(",", pos):
                return values if not bracket_stack and pos == len(text) else None
            pos += 1
        match = ENTRY_RE_BY_CLOSING_BRACKET[bracket_stack[-1]].match(text, pos)
    return None


def as_text(value: str) -> str | None:
    """Parse a JSON string, or return None for other values. Unpaired surrogates become ``?``."""
    if not value.startswith('"'):
        return None
    return (
        json.loads(value).encode(errors="replace").decode()
        if "\\" in value
        else value[1:-1]
    )


def as_flag(value: str) -> bool | None:
    """Parse a JSON boolean, or return None for other values."""
    return {"true": True, "false": False}.get(value)


def as_whole(value: str) -> int | None:
    """Parse an integral JSON number that fits in int64 (e.g. 123.0 or 1.23e2), or return None."""
    if not (match := NUMBER_RE.fullmatch(value)):
        return None
    sign, int_part, fraction, exponent_sign, exponent = match.groups("")
    digits = (int_part + fraction).rstrip("0")
    if not digits:
        return 0
    # Truncating the exponent to 20 digits is safe: no input is long enough to offset one that large.
    num_zeros = (
        int(f"{exponent_sign}0{exponent.lstrip('0')[:20]}")
        + len(int_part)
        - len(digits)
    )
    digits = digits.lstrip("0")
    if not 0 <= num_zeros <= 19 - len(digits):
        return None
    result = int(sign + digits) * 10**num_zeros
    return result if -(2**63) <= result < 2**63 else None


def as_date(value: str) -> date | None:
    """Parse a date from integer epoch milliseconds (UTC) or a string's yyyy-MM-dd prefix."""
    try:
        if (milliseconds := as_whole(value)) is not None:
            return date.fromordinal(
                EPOCH_ORDINAL + milliseconds // MILLISECONDS_PER_DAY
            )
        match = DATE_PREFIX_RE.match(as_text(value) or "")
        return date.fromisoformat(match[0]) if match else None
    except (ValueError, OverflowError):
        return None
