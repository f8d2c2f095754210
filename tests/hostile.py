"""Generate a small extract with frequent data quality issues of every kind.

All IDs, places and comments here are synthetic test data, and the corruption is deliberate.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from shopstrata.sources.manifest import ORDER_ITEMS, ORDER_REVIEWS

EDGE_CASE_TIMESTAMPS = [
    "2023",
    "2023-3",
    "2023-3-7 1:2:3",
    "2023-03-07T14:03",
    "2023-03-07 14",
    "\t2023-03-07\n",
    "2023-03-07 14:03:09.123456",
    "2023-03-07 14:03:09.1234567",
    "2023-03-07T14:03:09-03:00",
    "2023-03-07 14:03:09Z",
    "2023-03-12 02:30:00",
    "2023-11-05 01:30:00",
    "2023-02-30 00:00:00",
    "0000-00-00 00:00:00",
    "2023-03-07 24:00:00",
    "07/03/2023",
    "20230307",
    "14:03:09",
    "now",
    "",
    " ",
]
EDGE_CASE_AMOUNTS = [
    "0",
    "-0.01",
    "NaN",
    "Infinity",
    "-Infinity",
    "1e2",
    "1e16",
    "1e308",
    " 7.5 ",
    "+3",
    ".5",
    "5.",
    "1.005",
    "2.675",
    "0.004",
    "12,50",
    "$ 9.90",
    "15d",
    "1_000",
    "n/d",
    "",
    "49900",
]
EDGE_CASE_INTEGERS = [
    "0",
    "-1",
    "01",
    "+2",
    "3.0",
    "3.7",
    "-3.7",
    " 4 ",
    "24",
    "25",
    "999",
    "2147483647",
    "2147483648",
    "1e2",
    ".5",
    "7 un",
    "٣",
    "",
]
CITIES = [
    "São Tomé",
    " SAO TOME ",
    "sao tome\t",
    "sao tomme",
    "Sa\u0303o Tome",
    "Birigüi",
    "birigui",
    "AÇAÍ",
    "à beira",
    "  ",
    "",
    "vila 😀",
    'dois "rios", sul',
]
ZIPS = [
    "01001",
    "1001",
    "01002",
    "01003",
    "20000",
    "20001",
    "70000",
    "70000-1",
    "99999",
    "٠١٠٠١",
]
STATUSES = [
    "created",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "out_of_stock",
    "Shipped ",
]
PHRASES = [
    "ótimo produto",
    "NÃO PRESTA",
    'disse "ok", chegou',
    "atrasou\nmuito",
    "linha\r\nnova",
    "fim\\",
    "null",
    "😠 péssimo",
    "",
    " ",
    "bom bom bom",
    "é ok",
    "veio_com2defeito",
]
CATEGORY_NAMES = [
    ("luzes", "lights"),
    ("luzes", "lights"),
    ("caixas", "boxes"),
    ("caixas", "Crates"),
    ("caixas", None),
    ("bancos", "seats"),
    ("assentos", "seats"),
    ("vazio", ""),
    ("panos", None),
    (None, "unsorted"),
    ("raro", "it's rare"),
]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def dirty(self, value, edge_cases=(), corruption_rate=0.15):
        draw = self.random.random()
        return (
            None
            if draw < 0.04
            else (
                self.pick(edge_cases)
                if edge_cases and draw < corruption_rate
                else value
            )
        )

    def id(self, prefix: str, count: int):
        return self.dirty(
            f"{prefix}{self.random.randrange(count)}", ["", f"{prefix.upper()}1"], 0.06
        )

    def moment(self) -> datetime:
        year_month = self.pick(
            [(2022, 3), (2023, 2), (2023, 3), (2023, 7), (2023, 11), (2023, 12)]
        )
        return datetime(*year_month, 1) + timedelta(
            hours=6 * self.random.randrange(100)
        )

    def time(self, timestamp: datetime):
        return self.dirty(str(timestamp), EDGE_CASE_TIMESTAMPS)

    def amount(self):
        return self.dirty(
            self.pick(["10.00", "19.90", "0.10", "0.20", "49.90"]),
            EDGE_CASE_AMOUNTS,
            0.3,
        )

    def integer(self, max_value: int):
        return self.dirty(str(self.random.randint(1, max_value)), EDGE_CASE_INTEGERS)

    def order(self):
        order_number = self.random.randrange(150)
        start = self.moment()
        customer_id = self.dirty(f"c{order_number}", ["c1", "c2", "unknown"])
        day_offsets = (0, 1, 4, 14, 12)
        timestamps = [
            start + timedelta(days=offset * self.random.uniform(-0.1, 1.5) // 0.25 / 4)
            for offset in day_offsets
        ]
        status = self.dirty(self.pick(STATUSES))
        return (
            self.dirty(f"o{order_number}"),
            customer_id,
            status,
            *map(self.time, timestamps),
        )

    def item(self):
        order_id = "o1" if self.random.random() < 0.2 else self.id("o", 165)
        line_number = self.dirty(
            str(self.random.randint(1, 60 if order_id == "o1" else 5)), ["01"]
        )
        foreign_keys = self.id("p", 25), self.id("s", 12)
        return (
            order_id,
            line_number,
            *foreign_keys,
            self.time(self.moment()),
            self.amount(),
            self.amount(),
        )

    def payment(self):
        payment_type = self.dirty(self.pick(["card", "CARD", "voucher"]))
        return (
            self.id("o", 165),
            self.integer(2),
            payment_type,
            self.integer(12),
            self.amount(),
        )

    def review(self):
        review_id = f"{self.random.randrange(200) + 0xA00:032x}"
        malformed_ids = [
            review_id.upper(),
            review_id[1:],
            f"{review_id}0",
            f"{review_id}\n",
            "chegou",
        ]
        message = self.dirty(
            ". ".join(self.random.sample(PHRASES, self.random.randint(1, 3)))
        )
        texts = self.dirty(self.pick(PHRASES)), message
        timestamps = self.time(self.moment()), self.time(self.moment())
        return (
            self.dirty(review_id, malformed_ids),
            self.id("o", 165),
            self.integer(5),
            *texts,
            *timestamps,
        )

    def address(self):
        return tuple(
            self.dirty(self.pick(choices))
            for choices in (ZIPS, CITIES, ["VL", "TQ", "vl"])
        )

    def point(self):
        zip_code, city, state = self.address()
        if zip_code == "99999":
            zip_code = "88888"
        offset = sum(map(ord, zip_code or "")) % 9 * 0.2
        edge_cases = ["0", "91", "-181", "NaN", "junk", "-1.5", "-1.50"]
        lat, lng = (
            f"{base + offset + self.random.randrange(4) / 100:.2f}"
            for base in (-20, -45)
        )
        return (
            zip_code,
            self.dirty(lat, edge_cases),
            self.dirty(lng, edge_cases),
            city,
            state,
        )

    def product(self):
        category = self.dirty(self.pick(CATEGORY_NAMES)[0], ["LUZES", "outros"])
        return self.id("p", 22), category, *(self.integer(900) for _ in range(7))

    def loads(self):
        catalogue = [self.product() for _ in range(25)]
        for loaded_at in (
            datetime(2022, 7, 1),
            datetime(2023, 1, 1),
            datetime(2023, 3, 7, 14),
        ):
            catalogue = [
                self.product() if self.random.random() < 0.2 else p for p in catalogue
            ]
            yield from (
                (loaded_at, *p) for p in catalogue if self.random.random() < 0.85
            )
        yield datetime(2023, 7, 15), None, "luzes"
        yield from ((datetime(2023, 11, 1), *product) for product in catalogue)

    def update(self, update_id: int):
        order = self.order()
        changed_at = datetime(2023, 3, 8, 2, 30) + timedelta(
            hours=12 * self.random.randrange(20)
        )
        lag = timedelta(hours=self.pick([0, 1, 24, 24.001, 400]))
        return update_id, changed_at, changed_at + lag, *order

    def drop(self, file_id: int):
        source, make_record = self.pick(
            [(ORDER_ITEMS, self.item), (ORDER_REVIEWS, self.review)]
        )
        header = self.random.sample(
            [*source.columns, "channel", "Price", ""], self.pick([8, 10, 10])
        )
        line_end = self.pick(["\n", "\r\n"])
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        writer.writerow(header)
        for _ in range(self.pick([0, 5, 25])):
            values = dict(zip(source.columns, make_record()))
            if not source.free_text:
                values = {
                    name: value and value.replace("\n", "")
                    for name, value in values.items()
                }
            fields = [*(values.get(name, "web") for name in header), "surplus"]
            writer.writerow(
                fields[: self.pick([3, len(header), len(header), len(header), 99])]
            )
            buffer.write(line_end if self.random.random() < 0.1 else "")
        body = buffer.getvalue().removesuffix(self.pick(["", line_end]))
        arrived_at = datetime(2024, 1, 1, 2, 0, 0, self.pick([0, 250000])) + timedelta(
            self.pick([0, 1])
        )
        return file_id, source.name, arrived_at, self.pick(["", "", "\ufeff"]) + body

    def with_repeats(self, rows):
        rows = list(rows)
        rows += self.random.sample(rows, len(rows) // 8)
        self.random.shuffle(rows)
        return rows


def generate_adversarial_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the tables of an extract deterministically from a seed."""
    gen = _DataGenerator(seed)
    tables = {
        "raw_orders": (gen.order() for _ in range(260)),
        "raw_order_items": (gen.item() for _ in range(700)),
        "raw_order_payments": (gen.payment() for _ in range(250)),
        "raw_order_reviews": (gen.review() for _ in range(260)),
        "raw_customers": (
            (gen.id("c", 150), gen.id("u", 130), *gen.address()) for _ in range(220)
        ),
        "raw_sellers": ((gen.id("s", 11), *gen.address()) for _ in range(22)),
        "raw_geolocation": (gen.point() for _ in range(120)),
        "raw_products": (gen.product() for _ in range(45)),
        "raw_category_name_translate": CATEGORY_NAMES,
        "order_updates": map(gen.update, range(300)),
        "product_loads": gen.loads(),
    }
    csv_drops = [
        *map(gen.drop, range(24)),
        (-1, "order_items", datetime(2024, 1, 1), ""),
        (25, "order_reviews", datetime(2024, 1, 1), ""),
        (26, "sellers", datetime(2024, 1, 1), "seller_id\ns1\n"),
    ]
    tables = {name: gen.with_repeats(rows) for name, rows in tables.items()}
    buyer_ids = [
        None,
        "unknown",
        *[buyer_id for _, buyer_id, *_ in tables["raw_customers"][:12]] * 2,
    ]
    erasure_requests = [
        (request_id, buyer_id, datetime(2024, 1, 1))
        for request_id, buyer_id in enumerate(buyer_ids)
    ]
    return tables | {"csv_drops": csv_drops, "erasure_requests": erasure_requests}
