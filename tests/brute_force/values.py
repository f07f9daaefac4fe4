"""Price parsing, pack size parsing and row helpers."""

import math
import re
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

_PACK_RULES = [
    r"([0-9]+)()\s*(un|pieces|dozen|meia\s*dúzia|par|rolos|doses)",
    r"(?s)\A(?!.*ml).*?([0-9]+)()\s*(mt|m)",
    r"([0-9]+)\s*x\s*([0-9]+)\s*(cl|ml)",
    r"([0-9]+)\s*x\s*([0-9]+(?:\.[0-9]+)?)\s*(kg|g|l|ml)",
    r"()([0-9]+(?:\.[0-9]+)?)\s*(kg|g|l|ml)",
]


def price(text):
    amount = (text or "").replace("€", "").partition("/")[0].strip()
    amount = (
        amount.translate({ord("."): None, ord(","): "."}) if "," in amount else amount
    )
    is_number = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", amount
    )
    return float(amount) if is_number and math.isfinite(float(amount)) else None


def cents(shelf_price):
    return int((Decimal(str(shelf_price)) * 100).to_integral(ROUND_HALF_UP))


def standard_pack(name):
    match = next(
        filter(None, (re.search(pattern, name or "") for pattern in _PACK_RULES)), None
    )
    quantity, weight, unit = match.groups() if match else ("", "", "")
    base_unit = {"kg": "g", "g": "g", "l": "ml", "ml": "ml"}.get(unit)
    is_count_unit = unit in (
        "un",
        "par",
        "pieces",
        "dozen",
        "meia dúzia",
        "rolos",
        "doses",
    )
    return {
        "weight_value": (
            float(weight) * (1 if unit == base_unit else 1000) if base_unit else None
        ),
        "weight_unit": base_unit,
        "quantity": int(quantity) if is_count_unit and int(quantity) < 2**63 else None,
    }


def compute_unit_price(shelf_price, name):
    weight = standard_pack(name)["weight_value"]
    return shelf_price / weight if shelf_price is not None and weight else None


def select_columns(row, *columns):
    return {column: row[column] for column in columns}


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def drop_nulls(values):
    return [value for value in values if value is not None]


def mean(values):
    return statistics.fmean(values) if values else None
