"""Reference implementations for product pages, label lists, the catalogue export and the least-squares estimates."""

import ast
import math
import re
from functools import cache
from itertools import pairwise

import numpy as np

from tests.brute_force.tree import Node, parse
from tests.brute_force.values import group_rows, select_columns, standard_pack
from tests.support import ANY_DURATION, read_table_rows

SERVING_BLOCKS = {
    "reference_intake": "daily-value-intake-reference",
    "serving_size": "serving-size",
    "unit_of_measure": "serving-size--uom",
}


def _details(page):
    tree = parse(page["html"])
    record = select_columns(page, "detail_id", "product_id")
    description = {}
    for name, class_name in SERVING_BLOCKS.items():
        paragraphs = tree.first("div", class_name).all("p")
        record[name] = (
            paragraphs[1].tight_text() if len(paragraphs) > 1 else "Not found"
        )
    rows = tree.first("div", "nutrients-table").all("div", "nutrients-row")
    table = [
        [cell.tight_text() for cell in row.all("div", "nutriInfo-details")]
        for row in rows[1:]
    ]
    for header in tree.first("div", "ct-pdp--description-content").all("p", "mb-0"):
        siblings = [
            node
            for node in header.parent.children
            if isinstance(node, Node) and node.tag == "p"
        ]
        content = dict(pairwise(siblings)).get(header)
        description[header.tight_text().replace(":", "")] = (
            content and content.tight_text()
        )
    return record | {
        "nutrients": [
            dict(zip(("nutrient", "quantity", "unit"), cells))
            for cells in table
            if len(cells) == 3
        ],
        "description": [
            {"header": header, "content": content}
            for header, content in description.items()
        ],
    }


@cache
def item_details(data_dir):
    return [_details(page) for page in read_table_rows(data_dir, "product_pages")]


def _parse_number(text):
    return (
        float(text.replace(",", "."))
        if re.fullmatch("[0-9]+([.,][0-9]+)?", text)
        else None
    )


def nutrient_facts(data_dir):
    for page in item_details(data_dir):
        for line_no, entry in enumerate(page["nutrients"], 1):
            amount = _parse_number(entry["quantity"].removeprefix("<"))
            serving_size = _parse_number(page["serving_size"])
            yield {
                "detail_id": page["detail_id"],
                "line_no": line_no,
                "product_id": page["product_id"],
                **select_columns(entry, "nutrient", "unit"),
                "amount": amount,
                "is_upper_bound": entry["quantity"].startswith("<"),
                "per_100": (
                    amount * 100 / serving_size
                    if amount is not None and serving_size
                    else None
                ),
            }


def recipe_changes(data_dir):
    amounts_by_page = {
        detail_id: {(fact["nutrient"], fact["unit"]): fact["amount"] for fact in facts}
        for (detail_id,), facts in group_rows(
            nutrient_facts(data_dir), "detail_id"
        ).items()
    }
    pages = sorted(
        read_table_rows(data_dir, "product_pages"),
        key=lambda page: (page["fetched_at"], page["detail_id"]),
    )
    valid_pages = [
        page
        for page in pages
        if page["product_id"] is not None and page["detail_id"] in amounts_by_page
    ]
    for (product_id,), fetches in group_rows(valid_pages, "product_id").items():
        for previous_id, current_id in pairwise(page["detail_id"] for page in fetches):
            old_amounts, new_amounts = (
                amounts_by_page[previous_id],
                amounts_by_page[current_id],
            )
            for key in {key for key, _ in old_amounts.items() ^ new_amounts.items()}:
                yield {
                    "detail_id": current_id,
                    **dict(zip(("nutrient", "unit"), key)),
                    "product_id": product_id,
                    "previous_detail_id": previous_id,
                    "kind": (
                        "added"
                        if key not in old_amounts
                        else "removed" if key not in new_amounts else "changed"
                    ),
                    "old_amount": old_amounts.get(key),
                    "new_amount": new_amounts.get(key),
                }


def _parse_labels(text):
    try:
        entries = ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return None
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        return None
    return (
        entries
        if all(
            isinstance(value, str | None)
            for entry in entries
            for value in entry.values()
        )
        else None
    )


def product_labels(data_dir):
    groups = group_rows(
        read_table_rows(data_dir, "shop_c_rows"), "product_id", "product_labels"
    )
    for (product_id, text), rows in groups.items():
        if product_id is not None and text is not None:
            labels = _parse_labels(text)
            for label_no, label in (
                [(0, {})] if labels is None else enumerate(labels, 1)
            ):
                entry = {
                    "label_no": label_no,
                    "alt": label.get("alt"),
                    "title": label.get("title"),
                }
                yield {
                    "product_id": product_id,
                    "labels_text": text,
                    **entry,
                    "row_count": len(rows),
                }


def _fit_day_effects(rows, days):
    """Fit product and day fixed effects. A day's effect is identified if its contrast with the first is estimable."""
    columns = [*days, *{row["product_id"] for row in rows}]
    design = np.array(
        [
            [column in (row["price_date"], row["product_id"]) for column in columns]
            for row in rows
        ],
        float,
    )
    pseudoinverse = np.linalg.pinv(design, 1e-10)
    effects = pseudoinverse @ np.log([row["cents"] for row in rows])
    projection = pseudoinverse @ design
    for contrast in np.eye(len(columns))[: len(days)] - np.eye(len(columns))[0]:
        yield (
            100 * math.exp(contrast @ effects)
            if np.allclose(projection @ contrast, contrast)
            else None
        )


def _load_label_sets(data_dir):
    labels = group_rows(product_labels(data_dir), "product_id")
    return {
        product_id: {row["alt"] for row in rows} - {None}
        for (product_id,), rows in labels.items()
    }


def stream_batch_metrics(data_dir):
    for table_name in ("shop_a_rows", "shop_b_rows", "shop_c_rows"):
        rows = read_table_rows(data_dir, table_name)
        for column in rows[0] if rows else ():
            counts = {
                "line_count": len(rows),
                "null_count": sum(row[column] is None for row in rows),
            }
            yield {
                "input_name": table_name,
                "column_name": column,
                **counts,
                "elapsed_seconds": ANY_DURATION,
            }
