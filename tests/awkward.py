"""Synthetic edge-case tables that satisfy only the declared key constraints.

Values are drawn from small pools, so ties, duplicates and boundary dates are common. A third of
the foreign keys reference a single hot key, and some others are null or orphaned.
"""

from datetime import date, datetime, time, timedelta
from random import Random

from tests.support import RUN_DAY

PLANS = ["Basic", "Basic", "Pro", "Enterprise", "Free", "Custom", "Rebate"]
PLANS += ["pro", "Basic ", "", "É"]
PRICES = {
    "Basic": 19000,
    "Pro": 79000,
    "Custom": None,
    "Rebate": -500,
    "É": 2_000_000_000,
}
COUNTRIES = ["KR", "KR", "US", "kr", " US", "", "한국", None]
CHANNELS = ["Organic", "Referral", "organic", "", None]
AMOUNTS = [29000, 29000, 29000, 79000, 1, 0, -500, 3_000_000_000]

# Month ends, a leap day, two DST transitions, and the dates around each rule's threshold.
EDGE_CASE_DATES = [
    *map(date.fromisoformat, ["2023-12-31", "2024-01-30", "2024-02-29", "2024-11-03"]),
    *map(date.fromisoformat, ["2024-12-31", "2025-01-01", "2025-01-31", "2025-03-09"]),
    *(
        RUN_DAY - timedelta(days_ago)
        for days_ago in (92, 91, 90, 61, 33, 32, 31, 30, 29, 20, 19, 8, 7)
    ),
    *(RUN_DAY - timedelta(days_ago) for days_ago in (2, 1, 0, -1, -40)),
]
DAY_OFFSETS = [-40, -1, 0, 0, 1, 7, 8, 14, 15, 29, 30, 31, 59, 60, 61, 90, 92]
TIMES_OF_DAY = [time(0), time(1, 30), time(2, 30), time(12), time(23, 59, 59, 999999)]

USERS, SUBSCRIPTIONS, PAYMENTS = 150, 240, 3000


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def make_id(index: int) -> int:
        """Return a sparse ID. Some are negative or too large to represent exactly as a double."""
        return index * 3 + (0, 0, 0, 0, -10_000, 2**60)[index % 6]

    def random_foreign_key(parent_count: int) -> int | None:
        random_ids = [make_id(rng.randrange(parent_count + 10)) for _ in range(7)]
        return choice([*random_ids, None, *[make_id(1)] * 4])

    def random_timestamp(dates: list[date] = EDGE_CASE_DATES[:-4]) -> datetime:
        return datetime.combine(choice(dates), choice(TIMES_OF_DAY))

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_profile() -> dict:
        email = f"{choice('uUéÉ')}{rng.randrange(120)}@example.com"
        return {
            "email": choice(
                [email, email, email, f" {email} ", f"\t{email}", "none", ""]
            ),
            "country": choice(COUNTRIES),
            "marketing_channel": choice(CHANNELS),
            "signup_date": choice(EDGE_CASE_DATES),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        return rng.sample(rows, len(rows))

    users = [
        {
            "user_id": make_id(n),
            **random_profile(),
            "created_at": maybe_null(random_timestamp()),
        }
        for n in range(USERS)
    ]
    start_dates = {make_id(n): choice(EDGE_CASE_DATES) for n in range(SUBSCRIPTIONS)}
    subscriptions = [
        {
            "subscription_id": subscription_id,
            "user_id": random_foreign_key(USERS),
            "plan_type": choice(PLANS),
            "start_date": start_date,
            "status": choice(
                ["active", "active", "active", "cancelled", "Active", None]
            ),
            "cancelled_at": choice([None, start_date + timedelta(choice(DAY_OFFSETS))]),
            "created_at": maybe_null(random_timestamp()),
        }
        for subscription_id, start_date in start_dates.items()
    ]
    payments = [
        {
            "payment_id": make_id(n),
            "subscription_id": (payer_id := random_foreign_key(SUBSCRIPTIONS)),
            "amount": choice(AMOUNTS),
            "payment_date": choice(
                [start_dates.get(payer_id, RUN_DAY), choice(EDGE_CASE_DATES)]
            )
            + timedelta(choice(DAY_OFFSETS)),
            "status": choice(
                [*["success"] * 4, "failed", "failed", "SUCCESS", "success ", None]
            ),
            "refund_flag": choice([False, False, False, True, None]),
            "created_at": maybe_null(random_timestamp()),
        }
        for n in range(PAYMENTS)
    ]
    messages = [
        {
            "event_id": make_id(n),
            "payment_id": make_id(PAYMENTS + rng.randrange(-150, 50)),
            "subscription_id": random_foreign_key(SUBSCRIPTIONS),
            "amount": choice(AMOUNTS),
            "charge_date": choice(EDGE_CASE_DATES[-4:-2]),
            "outcome": choice(
                ["success", *["failed"] * 3, "refunded", "Refunded", "pending", None]
            ),
            "occurred_at": random_timestamp(
                [EDGE_CASE_DATES[3], EDGE_CASE_DATES[7], RUN_DAY]
            ),
            "detail": choice([None, "declined"]),
        }
        for n in range(900)
    ]
    requests = [
        {
            "request_id": make_id(n),
            "subscription_id": random_foreign_key(SUBSCRIPTIONS),
            "cancel_date": maybe_null(choice(EDGE_CASE_DATES[-8:])),
            "requested_at": random_timestamp(),
        }
        for n in range(200)
    ]
    signups = [
        {
            "signup_id": make_id(n),
            **{name: maybe_null(value) for name, value in random_profile().items()},
            "plan_type": choice([*PLANS, None, None, "x" * 50, "x" * 51]),
            "submitted_at": random_timestamp(),
        }
        for n in range(80)
    ]
    common_profiles = [random_profile() for _ in range(2)]
    extracts = [
        {
            "extract_id": make_id(n),
            "user_id": random_foreign_key(USERS) or make_id(1),
            **(choice(common_profiles) if rng.random() < 0.6 else random_profile()),
            "extracted_at": random_timestamp(),
        }
        for n in range(500)
    ]
    tables = {
        "users": users,
        "subscriptions": subscriptions,
        "payments": payments,
        "plan_prices": [
            {"plan_type": plan, "monthly_price": PRICES[plan]} for plan in PRICES
        ],
        "charge_results": add_duplicates(messages),
        "cancellations": add_duplicates(requests),
        "signups": add_duplicates(signups),
        "user_extracts": add_duplicates(extracts),
    }
    price_history = [
        {
            "price_id": make_id(n),
            "plan_type": choice(PLANS),
            "monthly_price": choice([*PRICES.values(), 29000, 0]),
            "valid_from": choice(EDGE_CASE_DATES[::2]),
            "valid_to": choice([None, choice(EDGE_CASE_DATES)]),
        }
        for n in range(40)
    ]
    return tables | {"plan_price_history": price_history}
