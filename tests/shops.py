"""Builders for small shop test datasets. All IDs, locations and text are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketlens import schema

ALL_TABLES = (
    *schema.EXPORT_TABLES,
    schema.DROP_FILES,
    schema.DROP_RECORDS,
    schema.REMOVAL_REQUESTS,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(10,8)": pa.decimal128(10, 8),
    "decimal(11,8)": pa.decimal128(11, 8),
}


def make_order(
    order_id,
    customer_id="c1",
    status="delivered",
    purchased="2018-01-01 10:00:00",
    **timestamps,
):
    milestones = (
        timestamps.get(name)
        for name in ("approved", "handed_over", "delivered", "promised")
    )
    return (order_id, customer_id, status, purchased, *milestones)


def make_item(
    order_id, position=1, product="p1", seller="s1", price="100", freight="10"
):
    return (order_id, position, product, seller, "2018-01-05 00:00:00", price, freight)


def make_payment(
    order_id, position=1, method="credit_card", installments=1, value="110"
):
    return (order_id, position, method, installments, value)


def make_review(
    review_id, order_id, score=5, message=None, answered="2018-02-01 00:00:00"
):
    return (review_id, order_id, score, None, message, "2018-01-31 00:00:00", answered)


def customer(
    customer_id, unique_id=None, state="SP", zip_prefix="01000", city="vila nova"
):
    return (customer_id, unique_id or f"person-{customer_id}", zip_prefix, city, state)


def seller(seller_id, state="SP", zip_prefix="01000", city="vila nova"):
    return (seller_id, zip_prefix, city, state)


def product(product_id, category="brinquedos", weight="500"):
    return (product_id, category, "40", "300", "2", weight, "20", "10", "15")


def make_location(zip_prefix, lat="-23.5", lng="-46.6", city="vila nova", state="SP"):
    return (zip_prefix, lat, lng, city, state)


def _cast_value(value, data_type: str):
    if value is not None and data_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and data_type in ("date", "timestamp_ntz"):
        return (date if data_type == "date" else datetime).fromisoformat(value)
    return value


def write_table(path: Path, table: schema.Table, rows) -> None:
    """Write rows to a single Parquet file. Dates, timestamps and decimals may be given as strings."""
    columns = {
        field.name: pa.array(
            [_cast_value(row[index], field.type) for row in rows],
            ARROW_TYPES[field.type],
        )
        for index, field in enumerate(table.fields)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_shop(folder: Path, **rows_by_table) -> str:
    """Write all tables to a folder as Parquet. Omitted tables are written empty."""
    assert set(rows_by_table) <= {table.name for table in ALL_TABLES}
    for table in ALL_TABLES:
        write_table(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def csv_record(row) -> str:
    """Serialize a row as one CSV record. A string is treated as already serialized."""
    if isinstance(row, str):
        return row
    cells = ["" if value is None else str(value) for value in row]
    return ",".join(
        '"' + cell.replace('"', '""') + '"' if set(cell) & set('",\r\n') else cell
        for cell in cells
    )


def write_csv_file(
    path: Path,
    table: schema.Table,
    rows,
    header: str | None = None,
    line_end: str = "\n",
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [header or ",".join(table.columns), *map(csv_record, rows)]
    path.write_bytes("".join(record + line_end for record in records).encode())


def _edge_case_exports(rng: random.Random, prefix: str, orders: int) -> dict[str, list]:
    """Generate export tables with many ties, nulls, orphaned foreign keys and boundary values."""

    def maybe_null(value, keep_probability=0.9):
        return value if rng.random() < keep_probability else None

    def generate_order(index: int):
        # The first two dates start with a DST transition in the session time zone.
        days = ["2017-10-15", "2018-02-18", "2017-11-30", "2018-06-30", "2018-07-02"]
        day = datetime.fromisoformat(rng.choice(days))
        purchased = day + timedelta(minutes=rng.choice([-30, 0, 30, 600]))
        promised = purchased + timedelta(days=10)
        return make_order(
            f"{prefix}o{index}",
            rng.choice(["c0", f"c{rng.randrange(64)}", f"{prefix}c{rng.randrange(8)}"]),
            rng.choice(
                ["delivered"] * 7 + ["shipped", "invoiced", "Delivered", "canceled"]
            ),
            purchased,
            approved=maybe_null(
                purchased
                + timedelta(seconds=rng.choice([-90.5, 0, 0.25, 3600, 7200, 86400 * 9]))
            ),
            handed_over=maybe_null(
                purchased + timedelta(hours=rng.choice([-6, 23, 24, 70]))
            ),
            delivered=maybe_null(
                promised
                + timedelta(hours=rng.choice([-150, -6, 0, 11, 12, 24, 54, 138, 144]))
            ),
            promised=maybe_null(promised),
        )

    def generate_item(order_id: str, position: int):
        price = maybe_null(
            rng.choice(["0", "1", "3", "10", "10", "29.90", "200", "-5"])
        )
        freight = maybe_null(
            rng.choice(["0", "0.10", "0.30", "0.50", "1", "3", "10", "17.23"])
        )
        seller_id = rng.choice(
            ["s0", f"s{rng.randrange(9)}", f"{prefix}s{rng.randrange(3)}"]
        )
        return make_item(
            order_id, position, f"p{rng.randrange(16)}", seller_id, price, freight
        )

    order_ids = [f"{prefix}o{index}" for index in range(orders + 3)]
    item_counts = {
        order_id: rng.choice([0, 1, 1, 1, 2, 3]) for order_id in order_ids
    } | {order_ids[0]: orders // 2}
    zips = ["01000", "1000", " 2000\t", "02000", "123456", "99999"]
    states = ["SP"] * 12 + [
        "RJ",
        "AM",
        "BA",
        "RS",
        "DF",
        "PR",
        "GO",
        "CE",
        "PA",
        "MG",
        "sp",
        "XX",
    ]
    cities = [
        "vila nova",
        "Vila Nova",
        "\u2003vila nova\xa0",
        "s\xe3o",
        "sa\u0303o",
        "\U0001f4e6",
        "\uff5a",
        "x" * 61,
    ]
    messages = [
        None,
        "",
        " ",
        "NA",
        'say "no"',
        "a,b",
        "one\r\ntwo\nthree\r",
        "\n",
        "back\\slash\\",
        "\U0001f4e6" * 401,
    ]
    categories = ["brinquedos", "moveis", "sem_nome", "sem_traducao", " moveis", None]
    methods = [*schema.PAYMENT_TYPES, "cash"]
    return {
        "shop_orders": [generate_order(index) for index in range(orders)],
        "order_items": [
            generate_item(order_id, position + 1)
            for order_id, count in item_counts.items()
            for position in range(count)
        ],
        "order_payments": [
            make_payment(
                order_id,
                position,
                rng.choice(methods),
                rng.randrange(4),
                rng.choice(["0", "12.35", "99"]),
            )
            for order_id in order_ids
            for position in range(rng.choice([0, 1, 1, 1]), rng.randrange(1, 5))
        ],
        "order_reviews": [
            make_review(
                f"{prefix}r{rng.randrange(orders * 2)}",
                rng.choice(order_ids),
                rng.choice([0, 1, 4, 5, 5, 10]),
                rng.choice(messages),
                maybe_null(f"2018-07-0{rng.randrange(1, 4)} 00:00:00"),
            )
            for _ in range(orders * 2)
        ],
        "customers": [
            customer(
                f"{prefix}c{n}",
                f"u{rng.randrange(45)}",
                *map(rng.choice, (states, zips, cities)),
            )
            for n in range(60)
        ],
        "sellers": [
            seller(f"{prefix}s{n}", *map(rng.choice, (states, zips[:4], cities)))
            for n in range(8)
        ],
        "products": [
            product(f"{prefix}p{n}", rng.choice(categories), maybe_null("500"))
            for n in range(14)
        ],
        "category_translation": [
            ("brinquedos", "toys"),
            ("moveis", "toys"),
            (f"{prefix}sem_nome", ""),
        ],
        "geolocation": [
            make_location(
                rng.choice(zips[:5]),
                *map(rng.choice, (["-23.5", "-3.1"], ["-46.6", "-60"], cities[:3])),
            )
            for _ in range(40)
        ],
    }


def _maybe_corrupt_record(rng: random.Random, cells: list) -> str:
    """Serialize cells as a CSV record, occasionally injecting a bad value or malformed syntax."""
    bad_cells = [
        "",
        " 1",
        "1e3",
        "-1",
        "007",
        "0.005",
        "99999999.995",
        "2147483648",
        "SP\n",
        "x" * 33,
    ]
    bad_cells += [
        "2018-02-30 00:00:00",
        "2018-02-03",
        "2018-02-03 24:00:00",
        "2018-02-03T01:00:00",
    ]
    random_value = rng.random()
    if random_value < 0.15:
        cells[rng.randrange(len(cells))] = rng.choice(bad_cells)
    elif random_value < 0.2:
        return csv_record(cells) + rng.choice([",one too many", ' and a 5" nail'])
    return csv_record(cells)


def _generate_daily_files(
    rng: random.Random, base_exports: dict[str, list]
) -> dict[str, list]:
    """Generate five days of files with new and existing rows in random order, and complete or incomplete headers."""
    new_exports = _edge_case_exports(rng, "new-", orders=25)
    new_exports["geolocation"] += [
        make_location(f"300{n % 6}", f"-{n}") for n in range(20)
    ]
    files, records = [], []
    for day in range(1, 6):
        for table in schema.EXPORT_TABLES:
            if rng.random() < 0.1:
                continue
            columns = rng.sample(table.columns, len(table.columns)) + rng.choice(
                [[], ["channel"], table.columns[:1]]
            )
            header = ",".join(columns).replace("name_length", "name_lenght")
            header_line = rng.choice([header] * 12 + [header.title(), None])
            files.append((len(files), f"2018-09-0{day}", table.name, header_line))
            candidate_rows = new_exports[table.name] * 3 + base_exports[table.name][:10]
            for row in rng.choices(
                candidate_rows, k=rng.choice([0, 25, 25, 25, 25, 25])
            ):
                cells = dict(zip(table.columns, row, strict=True))
                records.append(
                    (
                        len(records),
                        files[-1][0],
                        _maybe_corrupt_record(
                            rng, [cells.get(name) for name in columns]
                        ),
                    )
                )
    files.append((len(files), "2018-09-06", "coupons", "code"))
    return {
        "drop_files": files,
        "drop_records": [*records, (len(records), 999, "of,no,file")],
    }


def generate_edge_case_shop(seed: int = 7) -> dict[str, list]:
    """Generate all shop tables, filled with edge cases that their schemas allow."""
    rng = random.Random(seed)
    base_exports = _edge_case_exports(rng, "", orders=240)
    requests = [("shop_orders", f"o{index}") for index in (*range(1, 120), 1, 241)]
    requests += [("customers", f"c{index}") for index in range(0, 64, 2)]
    requests += [
        ("products", "p1"),
        ("products", "p15"),
        ("sellers", "s1"),
        ("sellers", None),
        ("coupons", "o0"),
    ]
    return {
        **base_exports,
        **_generate_daily_files(rng, base_exports),
        "removal_requests": [
            (index, *request) for index, request in enumerate(requests)
        ],
    }


def write_drop_folder(folder: Path, shop: dict[str, list]) -> str:
    """Reconstruct the original dated CSV files from a shop's landing tables."""
    for file_id, day, table_name, header in shop["drop_files"]:
        records = [
            text
            for _, record_file_id, text in sorted(shop["drop_records"])
            if record_file_id == file_id
        ]
        lines = [header or "", *records] if header or records else []
        path = folder / str(day) / f"{table_name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\r\n" for line in lines).encode())
    return str(folder)
