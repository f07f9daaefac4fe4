"""Reference implementations of the snapshot file queries, using the standard library's CSV reader."""

import csv
import io
import re
import statistics

import numpy as np
from tests.brute_force.values import (
    cents,
    group_rows,
    mean,
    compute_unit_price,
    select_columns,
    price,
    standard_pack,
)
from tests.support import read_table_rows

_EOF_SENTINEL = "<end of file>"


def _parse_csv(content):
    # Append a sentinel to detect an unclosed quote, which would make it part of the quoted field.
    text = content.removeprefix("\ufeff") + "\n" + _EOF_SENTINEL
    *complete_rows, last_row = filter(None, csv.reader(io.StringIO(text, newline="")))
    header, *records = complete_rows or [[]]
    valid_records = [
        dict(reversed(list(zip(header, record))))
        for record in records
        if len(record) == len(header)
    ]
    return {
        "header": header,
        "good": valid_records,
        "bad": len(records) - len(valid_records) + (last_row != [_EOF_SENTINEL]),
    }


def _records(file):
    headers = ("product_id", "product_name", "product_price", None)
    headers = (
        ("Product ID", "Product Name", "Price", "Price per unit")
        if file["source"] == "shop_a"
        else headers
    )
    columns = ("product_id", "product_name", "price_text", "unit_price_text")
    key = select_columns(file, "source", "snapshot_date", "category")
    return [
        key
        | {name: record.get(header) or None for name, header in zip(columns, headers)}
        for record in file["good"]
    ]


def _unified_price(record):
    return price(
        record["unit_price_text" if record["source"] == "shop_a" else "price_text"]
    )


def flat_folder_price_per_unit(data_dir):
    for (path,), writes in group_rows(
        read_table_rows(data_dir, "snapshot_files"), "file_path"
    ).items():
        file_name = path.rpartition("/")[2]
        if (
            not file_name.endswith(".csv")
            or file_name.startswith(".")
            or file_name == "processed_all_products.csv"
        ):
            continue
        latest_write = max(
            writes, key=lambda write: (write["written_at"], write["file_id"])
        )
        for record in _parse_csv(latest_write["content"])["good"]:
            name = record.get("product_name", record.get("Product Name"))
            raw_price = record.get("product_price", record.get("Price"))
            if name is not None and raw_price is not None:
                price_fields = {
                    "product_price": price(raw_price),
                    "price_per_unit": compute_unit_price(price(raw_price), name),
                }
                yield {"file_path": path} | standard_pack(name) | {
                    "product_name": name or None
                } | price_fields
