"""Edge-case landing tables: nulls, duplicates, ties, boundary values, and hot keys that hold a third of the rows.

All data is synthetic, including the deliberately malformed CSV lines.
"""

from datetime import datetime, timedelta
from random import Random

from tests.support import ts

BOUNDARY_IDS = [-(2**63), -1, 2**63 - 1]
PRODUCT_IDS = [*range(40), *BOUNDARY_IDS]
CUSTOMER_IDS = [*range(120), *BOUNDARY_IDS]
NAMES = [
    "Tea",
    "tea",
    "Téa",
    "Te\u0301a",
    " Tea ",
    "Total",
    "",
    "Zulm",
    "abor",
    "～",
    "😀" * 255,
    'a "b", c',
]
BAD_NAMES = [None, "x" * 256]
PRICES = [
    "$4.20",
    "4.20$",
    "$ 4.2",
    "4.205",
    "-1.005",
    "0",
    ".5",
    "+7.",
    "$1$2",
    "99999999.994",
    "0.004999999",
]
BAD_PRICES = [
    None,
    "",
    "$",
    "$1,450.00",
    "1e3",
    "free",
    "99999999.995",
    "\t4.20",
    "٤٢",
    "9" * 50,
]
GENDERS = [
    "male",
    " FEMALE ",
    "Male",
    "F",
    "",
    None,
    "male\t",
    "female\r",
    "\N{NO-BREAK SPACE}male",
]
QUANTITIES = [1, 1, 1, 2, 2, 3, 7, 0, -1, -2]
BAD_QUANTITIES = [None, 2**31 - 1, -(2**31)]
# Orders cluster around month, year and delivery boundaries, a leap day, and a daylight saving time gap.
TIMESTAMPS = [
    "2018-12-31 23:30",
    "2019-03-10 02:00",
    "2019-06-30 23:30",
    "2019-12-31 23:30",
    "2020-02-29 23:30",
]
OUTLIER_TIMESTAMPS = [
    "1500-02-28 23:30",
    "1969-12-31 23:30",
    "2020-06-30 23:30",
    "2020-09-30 23:30",
    "9998-12-31 23:30",
]
ORDER_GAPS = [
    timedelta(minutes=30 * n, microseconds=offset)
    for n in range(3)
    for offset in (0, 1)
]
ARRIVAL_DELAYS = [
    timedelta(days=days, microseconds=offset)
    for days in (0, 0, 1, 200)
    for offset in (-1, 0, 1)
]
BAD_FIELDS = [
    "1.0",
    "1e2",
    "\t1",
    "--1",
    "9" * 20,
    "2019-02-30 00:00:00",
    "2019-1-1 24:00:00",
    "2019-01-01",
    '"open',
]
BAD_LINES = ["", "   ", ",", "id,name,gender", '1,"a"b,2,3,4,5', "1,2,3,4,5,6,7,8"]


def tables(seed: int = 11) -> dict[str, list[tuple]]:
    gen = _DataGenerator(seed)
    update_times = [ts(timestamp) for timestamp in TIMESTAMPS]
    return {
        "staging_transactions": gen.with_copies(
            [gen.transaction() for _ in range(1500)]
        ),
        "staging_products": gen.with_copies([gen.product() for _ in range(110)]),
        "staging_customers": gen.with_copies([gen.customer() for _ in range(300)]),
        "product_updates": gen.with_copies(
            [(*gen.product(), gen.choice(update_times)) for _ in range(90)]
        ),
        "customer_updates": gen.with_copies(
            [(*gen.customer(), gen.choice(update_times)) for _ in range(200)]
        ),
        "transactions_csv": gen.files(
            [(*gen.transaction()[:-1], "a, note") for _ in range(600)], quoted=True
        ),
        "products_csv": gen.files([gen.product() for _ in range(150)], quoted=True),
        "customers_csv": gen.files([gen.customer() for _ in range(400)], quoted=False),
    }


class _DataGenerator(Random):
    def mostly(self, common_values: list, rare_values: list):
        return self.choice(rare_values if self.random() < 0.07 else common_values)

    def key(self, ids: list[int]) -> int | None:
        return ids[0] if self.random() < 1 / 3 else self.mostly(ids, [None])

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def parent(self) -> tuple:
        """Generate an (ID, name) pair for a supplier or store. ID 9 always has an invalid name."""
        parent_id = self.mostly([0, 0, 1, 2, 3], [None, 9])
        return parent_id, (
            self.choice(BAD_NAMES)
            if parent_id == 9
            else self.mostly(NAMES[parent_id or 0 :: 3], BAD_NAMES)
        )

    def product(self) -> tuple:
        name = self.mostly(NAMES, BAD_NAMES)
        price = self.mostly(PRICES, BAD_PRICES)
        return self.key(PRODUCT_IDS), name, price, *self.parent(), *self.parent()

    def customer(self) -> tuple:
        return (
            self.key(CUSTOMER_IDS),
            self.mostly(NAMES, BAD_NAMES),
            self.choice(GENDERS),
        )

    def transaction(self) -> tuple:
        day_offset = timedelta(days=self.choice([0, self.randrange(-20, 20)]))
        order_time = (
            ts(self.mostly(TIMESTAMPS, OUTLIER_TIMESTAMPS))
            + day_offset
            + self.choice(ORDER_GAPS)
        )
        return (
            self.key([*range(2000), *BOUNDARY_IDS]),
            self.mostly([order_time], [None]),
            self.key(self.choice([PRODUCT_IDS[:5], PRODUCT_IDS])),
            self.mostly(QUANTITIES, BAD_QUANTITIES),
            self.key(CUSTOMER_IDS),
            order_time + self.choice(ARRIVAL_DELAYS),
        )

    def field(self, value, quoted: bool) -> str:
        if isinstance(value, datetime):
            unpadded = f"{value.year}-{value.month}-{value.day} {value.hour}:{value.minute}:{value.second}"
            value = self.choice([value.isoformat(" ", "seconds"), unpadded])
        text = self.mostly(["{}"], [" {} "]).format(
            self.choice(["", "\\N"]) if value is None else value
        )
        if self.random() < 0.02:
            return self.choice(BAD_FIELDS)
        return (
            '"{}"'.format(text.replace('"', '""'))
            if quoted and ("," in text or self.random() < 0.2)
            else text
        )

    def files(self, rows: list[tuple], quoted: bool) -> list[tuple]:
        lines = [
            ",".join(self.field(value, quoted) for value in row) for row in rows
        ] + BAD_LINES
        line_endings = {"Z 1+1%.csv": "", "_a/b=c.csv": "\r", "é.csv.gz": ""}
        return [
            (file_name, line_number, line + ending)
            for file_index, (file_name, ending) in enumerate(line_endings.items())
            for line_number, line in enumerate(
                ["any,header", *lines[file_index :: len(line_endings)]], start=1
            )
        ]
