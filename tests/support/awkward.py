"""Generate a small dataset with a high rate of edge cases and data quality defects.

All data is synthetic, including the email addresses and the deliberately corrupted text.
IDs are drawn from small pools, so duplicates, ties and conflicting records are common. Every
table is skewed, with one hot key accounting for about a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta

from turnout.sources.schemas import SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
LARGEST, SMALLEST = 2**63 - 1, -(2**63)

# Daylight saving time starts in Central Europe, so the following hour does not exist locally.
DST_TRANSITION_TIME = datetime(2024, 3, 31, 2, 0)

PRODUCTS = [
    (1, "Season pass", "SeasonTicket", "2023-08-01 00:00:00"),
    (2, "Lounge pass", "SeasonTicket", "2023-08-01 00:00:00"),
    (70, "Home 1", "Match", "2024-03-30 20:00:00"),
    (10, "Home 10", "Match", "2024-03-31 02:30:00"),
    (20, "Home 2 (50%)", "Match", "2024-03-31 02:30:00"),
    (30, "Home _", "Match", "2024-03-31T03:10"),
    (0, "Home 1", "Match", "31/03/2024 01:15"),
    (-40, "Home é", "Match", "to be announced"),
    (71, "Parking Home 1 Home 1", "Parking", "2024-03-30 20:00:00"),
    (72, "home 10 meal", "Voucher", "2024-03-31 02:30:00"),
    (90, "Friendly", "match", "2025-01-01 12:00:00"),
]

TIME_FORMATS = [
    "%Y-%m-%d %H:%M:%S",
    f"%Y-%m-%d{NBSP}%H:%M:%S",
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%dT%H:%M:%S.25+02:00",
    "%Y-%m-%dT%H:%M+02:00",
    "%Y-%m-%d %H:%M-05:00",
    "%d/%m/%Y %H:%M:%S",
    f" %d/%m/%Y %H:%M{NBSP}",
    "%Y-%m-%d %H:%M",
    "%Y-%m-%dT%H:%M",
]
EDGE_CASE_TIMES = [
    None,
    "",
    NBSP,
    "0000-00-00 00:00:00",
    " 0000-00-00 00:00:00",
    "2024-03-31",
    "31/03/2024",
    "2024-02-30 10:00:00",
    "2024-03-31 24:00:00",
    "2024-03-31T02:30:00",
    "2024-03-31 02:30:00\n",
    "\t2024-03-31 02:30:00",
    "1969-12-31 23:59:59",
    "1500-03-01 10:00:00",
    "9999-12-31 23:59:59",
]
LABELS = [
    "Adult",
    " adulte ",
    "JEUGD",
    "Jeune",
    "senioren",
    "Uitnodiging",
    "Invitation ",
]
EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "Adlt",
    "jeun",
    "Sénior",
    "ſenior",
    "Youth\t",
    f"Adult{NBSP}",
    "VIP",
]
PRICES = [0.0, 18.0, 29.4, 420.0, 0.125, -0.125, -7.6]
EDGE_CASE_PRICES = [None, float("nan"), float("inf"), float("-inf")]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "<h1>502</h1>",
    '{"scan_id":1',
    '{"scan_id":1} {}',
    "{}",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all ten input tables, keyed by table name."""
    return _RowGenerator(seed).tables()


class _RowGenerator(random.Random):
    FANS = [7, 0, -3, LARGEST, SMALLEST, 2**53 + 1, *range(100, 154)]
    LINES = [5, 0, -8, LARGEST, *range(1000, 1116)]
    PAYMENTS = [3, 0, -1, -9, SMALLEST, LARGEST, *range(10, 64)]
    BARCODES = ["HOT", "", "hot", "HOT ", *(f"B{i}" for i in range(90))]
    PRODUCT_IDS = [30, *(product[0] for product in PRODUCTS)]

    def tables(self) -> dict[str, list[tuple]]:
        scans = [self.scan(scan_id) for scan_id in [LARGEST, SMALLEST, *range(-5, 595)]]
        self.shuffle(scans)
        deliveries = [self.delivery(delivery_id, scans) for delivery_id in range(150)]
        return {
            "product_catalogue": PRODUCTS,
            "fan": [(fan_id, self.email()) for fan_id in self.FANS],
            "ticket_transaction": [
                (payment_id, self.status(), self.price(), self.time())
                for payment_id in self.PAYMENTS
            ],
            "ticket_line": [self.line(line_id) for line_id in self.LINES],
            "ticket_transfer": self.replayed([self.transfer() for _ in range(180)]),
            "access_scan": scans,
            "cashless_transaction": [
                self.till_event(cashless_id) for cashless_id in range(-3, 700)
            ],
            "scan_webhook": self.replayed(deliveries),
            "ticket_line_change": self.replayed(
                [self.change(change_id) for change_id in range(70)]
            ),
            "renewal_outcome": [
                (fan_id, self.choice([0, 1, 1, 2])) for fan_id in self.FANS[::2]
            ],
        }

    def pick(self, values, edge_cases=(None,)):
        """Sample an edge case (12%), the first value as a hot key (33%), or any of the values."""
        draw = self.random()
        return (
            self.choice(edge_cases)
            if draw < 0.12
            else values[0] if draw < 0.45 else self.choice(values)
        )

    def replayed(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def moment(self) -> datetime:
        minutes = self.pick([30, *range(-80, 120, 5)], [0])
        seconds = self.choice([0, 0, 1, 59])
        return DST_TRANSITION_TIME + timedelta(minutes=minutes, seconds=seconds)

    def time(self) -> str | None:
        return self.pick(
            [self.moment().strftime(self.choice(TIME_FORMATS))], EDGE_CASE_TIMES
        )

    def fan(self) -> int | None:
        return self.pick(self.FANS, [None, 999])

    def product(self) -> int | None:
        return self.pick(self.PRODUCT_IDS, [None, 404])

    def price(self) -> float | None:
        return self.pick(PRICES, EDGE_CASE_PRICES)

    def status(self) -> int | None:
        return self.pick([1, 2], [None, None, 0, 7])

    def email(self) -> str | None:
        local_part = "".join(self.choices("abBé😀.", k=self.randint(0, 3)))
        templates = ["{}@x.example", " {}@X.EXAMPLE ", "{}@x.exampl", "É{}@x.example"]
        variants = [template.format(local_part) for template in templates]
        return self.pick(
            ["desk@x.example", *variants], [None, "", "none", "@", "\tdesk@x.example"]
        )

    def line(self, line_id: int | None) -> tuple:
        return (
            line_id,
            self.pick(self.PAYMENTS, [None, 999]),
            self.choice([1, 2, self.product(), self.product()]),
            self.pick(["Match", "SeasonTicket"]),
            self.status(),
            self.pick([1, 2]),
            self.price(),
            self.fan(),
            self.choice([self.pick(LABELS), self.choice(LABELS + EDGE_CASE_LABELS)]),
            self.choice([None, "Adult", "Youth", "Senior", "adult ", "Unmapped"]),
            self.choice([None] * 6 + ["HOT"] * 2 + ["REPRINT"] * 45 + self.BARCODES),
        )

    def transfer(self) -> tuple:
        product_id = self.choice([None, self.product()])
        return (
            self.pick(self.LINES, [None, 999]),
            product_id,
            self.fan(),
            self.fan(),
            self.time(),
        )

    def scan(self, scan_id: int) -> tuple:
        gate = self.pick(["G01", "G02", "g01", "BROKEN"])
        barcode = self.pick([*self.BARCODES, "REPRINT"], [None, "UNKNOWN"])
        if gate == "BROKEN" and self.random() < 0.9:
            barcode = None
        return scan_id, self.product(), barcode, self.time(), gate

    def till_event(self, cashless_id: int) -> tuple:
        malformed_refs = [
            None,
            "",
            "O_7_30",
            "o_7_30\n",
            "o_7",
            "o_٧_30",
            "o_007_1",
            f"o_{'9' * 19}_1",
        ]
        return (
            cashless_id,
            self.product(),
            self.pick([f"o_{self.fan()}_30"], malformed_refs),
            self.pick(["V"], ["C", "v", None]),
            self.pick(["withdraw"], ["refund", "topup", None]),
            self.pick([350, 500, 1200, 900_000], [None, 0, -250]),
            self.time(),
        )

    def delivery(self, delivery_id: int, scans: list[tuple]) -> tuple:
        scan = self.choice(
            [self.choice(scans), self.scan(self.pick(range(580, 610), [None, "5"]))]
        )
        payload = dict(zip(SCHEMAS["access_scan"].names, scan))
        payload |= self.pick(
            [{}, {"device": {"gate": 1}}], [{"gate": 5}, {"product_id": 30.0}]
        )
        return (
            delivery_id,
            self.moment(),
            self.pick([json.dumps(payload)], EDGE_CASE_PAYLOADS),
        )

    def change(self, change_id: int) -> tuple:
        operation = self.pick(["upsert", "upsert", "delete"], [None, "UPSERT"])
        return (
            change_id,
            self.moment(),
            operation,
            *self.line(self.pick(self.LINES, [None, 999, 998])),
        )
