"""Generate synthetic input tables with deliberate nulls, duplicates, invalid values and corrupt bytes.

Unlike in real exports, row numbers are not ordered by run date.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.datasets import (
    ASSIGNMENTS,
    DATASETS,
    ITEM_META,
    ORDER_ITEMS,
    POSTS,
)

EDGE_CASE_INTEGERS = [
    None,
    "",
    " ",
    "3.0",
    "2.5",
    "1e1",
    "+4",
    "-2",
    "0",
    "1,0",
    "two",
    " 5\t",
    "9" * 20,
    "٣",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "19.95",
    "1.234,5",
    "-5,5",
    "9,95 €",
    "inf",
    "1,2,3",
    ",5",
    "0,00005",
    " 7,1\n",
    "0",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30 01:00:00",
    "0000-00-00 00:00:00",
    "2025-03-01 24:00:00",
    "1/3/25",
]
ITEM_NAMES = [
    None,
    "",
    "Mug",
    "Cap - Red",
    "Cap - Red - M",
    "Cap - Red - L",
    "Cap -  Blue  - S ",
    "Cap - Blue - Ñ",
    "CAP - RED - M",
    "Pro - Boot - Tan - 42",
    "Boot – Tan – 42",
    "Sock - - - X",
    " -  - ",
    'Tee "𝒳" - 🎈, too - \n',
]
STORE_NAMES = ["Web", "Web", "Web", " Web ", "WEB", "Élan", "Zoo", "", "\t", None]
STAFF_NAMES = ["ana-maría o'neil", " BO  DE LA cruz", "bot 24h", "", None]
MALFORMED_RECORDS = [
    b"",
    b'1,"cut off',
    b"1,Se\xf1al",
    b'1,"a"b',
    b"1,a\nb",
    b"7",
    b"1" + b"," * 30,
    b'1,5" nail',
]


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def mostly(self, default, edge_cases, edge_case_rate=0.12):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def order_id(self):
        return self.mostly(
            self.random.randrange(1, 70), [None, 5, 5, 5, 0, -3, 2**40, 2**62], 0.3
        )

    def line_id(self):
        return self.mostly(self.random.randrange(1, 330), [None, 9, 9, 0, -1, 2**41])

    def money(self):
        return self.mostly(
            f"{self.random.randrange(40)},{self.random.choice('059')}",
            EDGE_CASE_AMOUNTS,
        )

    def time(self):
        """Generate a timestamp biased toward a DST transition and whole hours, to test boundaries."""
        day = self.mostly(
            date(2024, 10, 1) + timedelta(self.random.randrange(430)),
            ["2025-03-30"],
            0.4,
        )
        time_str = (
            f"{self.mostly(self.random.randrange(5), [6, 12, 13, 19, 20], 0.3):02}:00:0"
        )
        time_str += self.random.choice("001")
        return self.mostly(
            f"{day} {time_str}",
            [
                *EDGE_CASE_TIMESTAMPS,
                f"{day}",
                f"{day}T{time_str}",
                f" {day}\t {time_str}",
            ],
        )

    def item(self):
        name = self.random.choice(ITEM_NAMES)
        return {
            "order_item_id": self.line_id(),
            "order_id": self.order_id(),
            "order_item_name": name,
        }

    def meta(self):
        key = self.random.choice(
            ["_product_id"] * 3
            + ["_qty", "_line_total"] * 2
            + ["_variation_id", "_line_tax", "_line_subtotal", "_line_subtotal_tax"]
        )
        number = (
            int(self.random.expovariate(0.2))
            if key == "_product_id"
            else self.random.randrange(4)
        )
        value = (
            self.money()
            if key.startswith("_line")
            else self.mostly(str(number), EDGE_CASE_INTEGERS)
        )
        raw_key = self.mostly(
            key, [None, "", "note", key.upper(), f" {key} \n", f"{key} x"]
        )
        return {
            "meta_id": 1,
            "order_item_id": self.line_id(),
            "meta_key": raw_key,
            "meta_value": value,
        }

    def assignment(self):
        order_id = self.order_id()
        return {
            "order_id": order_id,
            "order_id_x": self.mostly(order_id, [None, 1]),
            "order_id_y": self.mostly(order_id, [None, 2]),
            "store_name": self.random.choice(STORE_NAMES),
            "staff_id": self.mostly(self.random.randrange(5), [None, -1, 2**33]),
            "staff_name": self.random.choice(STAFF_NAMES),
            "num_items": self.mostly(str(self.random.randrange(6)), EDGE_CASE_INTEGERS),
            "total_value": self.money(),
            "fecha": self.time(),
            "post_date": self.time(),
        }

    def post(self):
        order_id = self.order_id()
        return {
            "id": order_id,
            "ID": order_id,
            "post_date": self.time(),
            "post_title": self.random.choice(ITEM_NAMES),
            "post_status": self.random.choice(
                ["completed", " completed", "Refunded", "", None]
            ),
            "post_type": self.mostly(
                "shop_order", ["post", "Shop_Order", " shop_order", None]
            ),
        }

    def of(self, dataset):
        generators = {
            ORDER_ITEMS: self.item,
            ITEM_META: self.meta,
            ASSIGNMENTS: self.assignment,
            POSTS: self.post,
        }
        return generators[dataset]()

    def record(self, row, header, encoding):
        separator = ";" if ";" in header else ","
        fields = []
        for column in header.removeprefix("﻿").split(separator):
            value = row.get(column)
            text = self.mostly(
                "" if value is None else str(value),
                ["NULL", " NULL", "#REF!", "12.0"],
                0.03,
            )
            text = row["fecha"] if column == "fecha" and row.get("keep_time") else text
            needs_quotes = (
                any(char in text for char in f'"\n{separator}')
                or self.random.random() < 0.2
            )
            fields.append('"' + text.replace('"', '""') + '"' if needs_quotes else text)
        return separator.join(fields).encode(encoding, "replace")


def _nightly_exports():
    """Return file specs for three nightly runs: publishable, missing order timestamps, and incomplete."""
    valid_run, missing_ts_run, incomplete_run = (
        date(2025, 12, day) for day in (1, 2, 4)
    )
    return [
        *(
            (valid_run, f"{name}.csv", dataset, dataset.header)
            for name, dataset in DATASETS.items()
        ),
        (valid_run, "a_order_items.csv", ORDER_ITEMS, ORDER_ITEMS.header),
        (
            valid_run,
            "till.txt",
            ASSIGNMENTS,
            "fecha;store_name;order_id;total_value;staff_name",
        ),
        (
            missing_ts_run,
            "X_ORDER_ITEMS_01.csv",
            ORDER_ITEMS,
            "﻿order_id,order_item_id,order_id,a.b,row_no",
        ),
        (
            missing_ts_run,
            "order_itemmeta.csv",
            ITEM_META,
            '"order_item_id",meta_key,"a,\r\n""b""",NULL',
        ),
        (missing_ts_run, "posts_with_hours.csv", POSTS, "id,post_date,post_type"),
        (
            missing_ts_run,
            "order_with_staff_assignment.csv",
            ASSIGNMENTS,
            "till_code,order_id,fecha,Store_Name",
        ),
        (incomplete_run, "order_items.csv", ORDER_ITEMS, ORDER_ITEMS.header),
        (incomplete_run, "order_items_retry.csv", ORDER_ITEMS, None),
        (incomplete_run, "ORDER_ITEMMETA.CSV", ITEM_META, ITEM_META.header),
        (
            incomplete_run,
            "_03:00_orders_with_staff_assignment.csv",
            ASSIGNMENTS,
            ASSIGNMENTS.header,
        ),
        (incomplete_run, "post_with_hours.csv", POSTS, 'ID,"post_date,post_type'),
    ]


def _write_customers(output_dir: Path, rng: random.Random, num_rows: int) -> None:
    """Write customers with duplicate and missing keys, and orders with null customers, dates or amounts."""
    customers = {
        "c_custkey": [None, 1, *range(1, 30)],
        "c_name": rng.choices(["Ana", "Bo", " bo", None], k=31),
        "c_mktsegment": rng.choices(["HOME", "home", None], k=31),
    }
    timestamps = [
        datetime(2025, 1, 1) + timedelta(hours=rng.randrange(9000))
        for _ in range(num_rows // 5)
    ]
    orders = {
        "o_custkey": rng.choices([None, *range(5, 80), *[7] * 40], k=num_rows),
        "o_orderdate": rng.choices([None, *timestamps], k=num_rows),
        "o_totalprice": rng.choices(
            [10.5, 99.25, 0.0, -7.0, None, float("nan"), float("-inf")], k=num_rows
        ),
    }
    pq.write_table(pa.table(customers), output_dir / "customer.parquet")
    pq.write_table(pa.table(orders), output_dir / "orders.parquet")


def write_messy_tables(output_dir: Path, seed: int, num_rows: int = 300) -> str:
    """Write the Bronze history, export archive and customer tables, with roughly `num_rows` rows each."""
    generator = _RowGenerator(seed)
    for name, dataset in DATASETS.items():
        count = num_rows * 8 if dataset is ITEM_META else num_rows
        rows = [
            {
                "row_no": row_no,
                "run_date": date(2025, 3, generator.random.randrange(20, 32)),
                **generator.of(dataset),
            }
            for row_no in generator.random.sample(range(-count, 3 * count), count)
        ]
        schema = to_arrow_schema(dataset.history_schema)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )

    files, records = [], []
    for file_id, (run_date, file_name, dataset, header) in enumerate(
        _nightly_exports()
    ):
        files.append(
            dict(
                file_id=file_id,
                run_date=run_date,
                file_name=file_name,
                header_line=header,
            )
        )
        needs_timestamp = (
            dataset is ASSIGNMENTS and run_date.day == 1 and file_name.endswith(".csv")
        )
        for _ in range(num_rows // 3 if header else 0):
            row = generator.of(dataset)
            if needs_timestamp:
                row |= {"fecha": "2025-11-30 10:00:00", "keep_time": True}
            record = generator.record(
                row, header, "latin-1" if ";" in header else "utf-8"
            )
            records.append(
                (
                    file_id,
                    (
                        record
                        if needs_timestamp
                        else generator.mostly(record, MALFORMED_RECORDS)
                    ),
                )
            )
    records.append((999, b"a record of a file that is not listed"))
    pq.write_table(pa.Table.from_pylist(files), output_dir / "export_files.parquet")
    numbered_records = [
        {"row_no": 3 * index, "file_id": file_id, "record_bytes": record}
        for index, (file_id, record) in enumerate(records)
    ]
    pq.write_table(
        pa.Table.from_pylist(numbered_records), output_dir / "export_records.parquet"
    )
    _write_customers(output_dir, generator.random, num_rows)
    return str(output_dir)
