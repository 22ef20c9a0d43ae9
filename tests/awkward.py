"""Generate a small export dense in edge cases. All values are synthetic.

Timestamps are a few anchors offset by the rules' time intervals, with up to a microsecond of jitter.
Amounts come from a short list around the rules' thresholds, so ties and boundary values are frequent.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import account, make_client, make_payment, make_tax_number

CLIENT_IDS = [-7, *range(1, 22), 2**40, 2**63 - 1]
LATE_CLIENT_IDS = [30, 31]
EXTRACT_TIMES = [datetime(2025, 1, 15, 2), datetime(2025, 3, 9, 2, 30)]

INDUSTRIES = ["IT", "IT", "it", "IT ", "Retail", "", None]
DIRECTIONS = ["INCOME"] * 10 + ["OUTCOME"] * 10 + [None, "income", "REFUND"]
AMOUNTS = [
    "0",
    "0.01",
    "1",
    "1",
    "5",
    "-5",
    "94.99",
    "95",
    "100",
    "100",
    "100.01",
    "310.05",
]
LARGE_AMOUNTS = ["333333.33", "333333.34", "400000", "999999.99", "1000000", "-2000000"]
HUGE_AMOUNT = "9999999999999999.99"

DESCRIPTIONS = [
    None,
    "",
    "  ",
    "Аренда склада",
    "АРЕНДА СКЛАДА ",
    "Заём до востребования",
    "Зае\N{COMBINING DIAERESIS}м до востребования",
    'счёт 7, "срочно" | a\\b\tc\r\nd',
    "\N{GRINNING FACE}" * 49 + "ab",
    "\N{FULLWIDTH TILDE} последний по UTF-16",
    "я" * 50 + " первый",
    "я" * 50 + " второй",
    "очень " * 800 + "длинный",
]

# The second-to-last timestamp falls in the daylight saving gap of the test session's time zone.
ANCHOR_TIMES = [
    datetime(2020, 1, 1),
    datetime(2023, 7, 1),
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 2, 29, 18),
    datetime(2024, 8, 31, 23, 55),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 15, 2),
    datetime(2024, 3, 10, 2, 30),
    datetime(2031, 1, 1),
]
TIME_OFFSETS = [
    *(timedelta(minutes=minutes) for minutes in (0, 0, 5, 10, 30, 60, 90)),
    *(timedelta(days=days) for days in (1, 1, 3, 30, 90, 180)),
]

AMOUNT_TEXTS = [
    *["10.00", "-3", "0.5"] * 5,
    *("310.005", "-0.005", "0" * 45 + "1.00", "1." + "4" * 60, "9999999999999999.994"),
    *("9999999999999999.995", "1" + "0" * 16, "9" * 50),
    *(
        "1200,50",
        "1e5",
        "",
        " 5",
        "5\n",
        ".5",
        "5.",
        "+5",
        "\N{ARABIC-INDIC DIGIT FIVE}",
        None,
    ),
]

# Synthetic review replies.
REPLIES = [
    None,
    "",
    "Да.",
    "**НЕТ**, да и всё",
    "Данные\nнетипичны",
    "Итог:\n1да2",
    "нет",
]

# Intentionally malformed payloads.
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    '"text"',
    '{"amount": "1',
    "{'a': '1'}",
    "{}",
]
PAYLOAD_SUFFIXES = [""] * 20 + [" \n", " x", "{}", ",{}", "]", ',"0"]']
EDGE_CASE_FIELD_VALUES = {
    "account_id": [None, "7", 7.0, True, 2**63, -(2**63), [7]],
    "transaction_date": [
        *(None, 5, "2025-02-30T10:00:00", "2025-01-02 10:00:00"),
        "2024-03-10T02:30:00",
    ],
    "amount": [None, 5, "1.005", "1,5", "1" * 17, "1\n", "-0", HUGE_AMOUNT],
    "currency": [None, 643, "", "USD"],
    "transaction_type": [None, "income", "", ["INCOME"], "OUTCOME"],
    "description": [*DESCRIPTIONS, {"text": "x"}, "null"],
    "counterparty_inn": [None, 77, "007"],
    "channel": [{"amount": "9"}],
}


def generate_edge_case_tables(seed=1):
    """Generate rows for every table in an export, keyed by table name."""
    rng = random.Random(seed)

    def random_timestamp():
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        return rng.choice(ANCHOR_TIMES) + rng.choice(TIME_OFFSETS) + jitter

    def random_client(client_id):
        return make_client(
            client_id,
            company_name=rng.choice(['ООО "Ромашка"', 'ООО "Ромашка"', "O'Hara 100%s"]),
            industry=rng.choice(INDUSTRIES),
            region=rng.choice(["North", "North", None]),
            is_active=rng.choice([True, True, False, None]),
        )

    owner_ids = [
        *CLIENT_IDS[:-3],
        *CLIENT_IDS[-2:],
        1,
        1,
        2,
        None,
        999,
        *LATE_CLIENT_IDS,
    ]
    accounts = [
        account(
            2**33 + n,
            owner_id,
            current_balance=rng.choice([None, Decimal(0), Decimal("-1.50")]),
        )
        for n, owner_id in enumerate(owner_ids)
    ]
    account_ids = [row["account_id"] for row in accounts] + [None, 5]
    external_inns = [None, "", "0", "00", "7700000001", "7700000002"]

    def random_payment(transaction_id):
        is_hot_account = rng.random() < 1 / 3
        index = 1 if is_hot_account else rng.randrange(len(account_ids))
        client_inns = [
            make_tax_number(client_id)
            for client_id in CLIENT_IDS[index - index % 4 :][:5]
        ]
        is_large = rng.random() < (0.4 if is_hot_account else 0.04)
        return make_payment(
            transaction_id,
            account_ids[index],
            random_timestamp(),
            rng.choice(LARGE_AMOUNTS if is_large else AMOUNTS),
            rng.choice(DIRECTIONS),
            currency=rng.choice(["RUB", "RUB", "USD", None]),
            description=rng.choice(DESCRIPTIONS),
            counterparty_inn=rng.choice(external_inns * 2 + client_inns),
        )

    ids = iter(rng.sample(range(-(2**40), 2**62), 4000))
    payments = [random_payment(next(ids)) for _ in range(1200)]
    payments += [
        make_payment(next(ids), account_ids[9], random_timestamp(), sign + HUGE_AMOUNT)
        for sign in ("", "", "-")
    ]
    account_by_inn = {
        make_tax_number(a["client_id"]): a["account_id"]
        for a in accounts
        if a["client_id"]
    }
    client_by_account = {a["account_id"]: a["client_id"] for a in accounts}
    for payment in rng.sample(payments, 500):
        follow_up_time = payment["transaction_date"] + rng.choice(TIME_OFFSETS[:9])
        follow_up = payment | {
            "transaction_id": next(ids),
            "transaction_date": follow_up_time,
        }
        if payment.get("counterparty_inn") in account_by_inn and client_by_account.get(
            payment["account_id"]
        ):
            follow_up["account_id"] = account_by_inn[payment["counterparty_inn"]]
            follow_up["counterparty_inn"] = make_tax_number(
                client_by_account[payment["account_id"]]
            )
            follow_up["transaction_type"] = "INCOME"
        payments.append(follow_up)

    def mutate_payment(original):
        replacement = random_payment(original["transaction_id"])
        return original | {
            name: replacement[name] for name in rng.sample(sorted(replacement), 2)
        }

    extract_candidates = rng.sample(payments, 200) + [
        random_payment(next(ids)) for _ in range(100)
    ]

    # Recurring payments: a four-month series, one that is too short, and one that is still active.
    payments += [
        make_payment(
            next(ids),
            account_ids[3],
            datetime(2024, month, 5),
            70,
            counterparty_inn="0",
        )
        | {"currency": currency}
        for month in (1, 2, 2, 3, 4, 6, 7, 10, 11, 12)
        for currency in ("RUB", None)
    ]

    def with_duplicates(rows):
        all_rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(all_rows, len(all_rows))

    def make_staging_rows(rows, **edge_case_values):
        for row in rows:
            for name in row:
                if rng.random() < 0.06:
                    row[name] = rng.choice([None, *edge_case_values.get(name, [])])
        return [
            {"row_id": n} | row for n, row in enumerate(with_duplicates(rows), start=1)
        ]

    def random_payload():
        if rng.random() < 0.1:
            return rng.choice(MALFORMED_PAYLOADS)
        fields = {
            "account_id": 7,
            "transaction_date": "2024-03-09T02:30:00",
            "amount": "12.5",
        }
        for name in rng.sample(sorted(EDGE_CASE_FIELD_VALUES), rng.randrange(3)):
            fields[name] = rng.choice(EDGE_CASE_FIELD_VALUES[name])
        return json.dumps(fields, ensure_ascii=rng.random() < 0.5) + rng.choice(
            PAYLOAD_SUFFIXES
        )

    return {
        "bank_clients": [random_client(client_id) for client_id in CLIENT_IDS],
        "bank_accounts": accounts,
        "bank_transactions": with_duplicates(payments),
        "credit_applications": [
            {
                "application_id": n,
                "client_id": rng.choice([*CLIENT_IDS, 1, 1, 1, None, 999]),
                "request_date": random_timestamp(),
                "requested_amount": rng.choice([None, Decimal(0), Decimal(5000)]),
                "requested_term_months": rng.choice([None, 12]),
                "status": rng.choice(
                    ["APPROVED", "REJECTED", "IN_REVIEW", "approved", None]
                ),
            }
            for n in range(200)
        ],
        "client_extracts": with_duplicates(
            [
                random_client(client_id) | {"extracted_at": extracted_at}
                for extracted_at, new_client_id in zip(EXTRACT_TIMES, LATE_CLIENT_IDS)
                for client_id in {
                    *rng.sample(CLIENT_IDS, 18),
                    new_client_id,
                    LATE_CLIENT_IDS[0],
                }
            ]
        ),
        "transaction_extracts": with_duplicates(
            [
                mutate_payment(original) | {"extracted_at": extracted_at}
                for extracted_at in EXTRACT_TIMES
                for original in rng.sample(extract_candidates, 200)
            ]
        ),
        "staged_clients": make_staging_rows(
            [random_client(rng.randrange(15, 120)) for _ in range(60)],
            inn=["1" * 13, "\N{GRINNING FACE}" * 12, make_tax_number(1)],
            company_name=["", "я" * 255, "я" * 256],
            industry=["x" * 100 + " "],
        ),
        "staged_accounts": make_staging_rows(
            [
                account(
                    2**33 + rng.randrange(20, 200),
                    rng.randrange(60),
                    current_balance=rng.choice(AMOUNT_TEXTS),
                )
                for _ in range(120)
            ],
            currency=["RUB ", ""],
        ),
        "staged_transactions": make_staging_rows(
            [
                random_payment(
                    rng.choice([next(ids)] * 9 + [payments[0]["transaction_id"]])
                )
                | {
                    "account_id": 2**33 + rng.randrange(90),
                    "amount": rng.choice(AMOUNT_TEXTS),
                }
                for _ in range(200)
            ],
            transaction_type=[
                "INCOME ",
                "",
                "IN\N{CYRILLIC CAPITAL LETTER ES}OME",
                "x" * 21,
            ],
        ),
        "staged_applications": make_staging_rows(
            [
                {
                    "application_id": rng.randrange(180, 400),
                    "client_id": rng.randrange(60),
                    "request_date": random_timestamp(),
                    "requested_amount": rng.choice(AMOUNT_TEXTS),
                    "status": rng.choice(
                        ["APPROVED", "IN_REVIEW", "REJECTED", "rejected", ""]
                    ),
                }
                for _ in range(80)
            ]
        ),
        "payment_messages": with_duplicates(
            [
                {
                    "message_id": n,
                    "received_at": random_timestamp(),
                    "payload": random_payload(),
                }
                for n in range(500)
            ]
        ),
        "past_reviews": with_duplicates(
            [
                {
                    "review_id": n,
                    "client_id": rng.choice([*CLIENT_IDS, 999]),
                    "reviewed_at": rng.choice(ANCHOR_TIMES),
                    "reply": rng.choice(REPLIES),
                }
                for n in range(150)
            ]
        ),
    }
