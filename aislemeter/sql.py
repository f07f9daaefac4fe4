"""Record extraction for SQL callers, exposed as a user-defined table function (UDTF) for lateral joins.

    SELECT page.category, tile.product_name, tile.product_price
    FROM listing_pages AS page, LATERAL extract_records(page.html, 'shop_c') AS tile
    WHERE page.run_date = DATE '2026-01-12' AND tile.failed_field IS NULL

A UDTF can't return column expressions, so the type parsing that `analytics.records` does with expressions is
reimplemented here on Python values. Tests check that both implementations return the same rows.
"""

import json
import math
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

from aislemeter.functions.numbers import DECIMAL_PATTERN, FLOAT_PATTERN
from aislemeter.functions.text import WHITE_SPACE
from aislemeter.sources.specs import (
    WHOLE_PAGE_SELECTOR,
    Field,
    ExtractionSpec,
    load_bundled_specs,
    make_page_reader,
    parse_spec,
)

LISTING_TILES = """
WITH answered AS (SELECT source, category, run_date, page_no, fetch_id, html FROM {pages} WHERE http_status = 200)
SELECT page.* EXCEPT (html), record_no AS tile_no, product_id, product_name, price, failed_field
FROM answered AS page, LATERAL extract_shop_tiles(html, 'shop_a') WHERE source = 'shop_a'
UNION ALL
SELECT page.* EXCEPT (html), record_no, product_id, product_name, price, failed_field
FROM answered AS page, LATERAL extract_shop_tiles(html, 'shop_b') WHERE source = 'shop_b'
UNION ALL
SELECT page.* EXCEPT (html), record_no, product_id, product_name, product_price, failed_field
FROM answered AS page, LATERAL extract_shop_tiles(html, 'shop_c') WHERE source = 'shop_c'
"""


def _parse_number(text: str, pattern: str = DECIMAL_PATTERN) -> float | None:
    return float(text) if re.fullmatch(pattern, text) else None


def _price(text: str) -> float | None:
    amount = text.replace("€", "").partition("/")[0].strip(WHITE_SPACE)
    price = _parse_number(
        amount.replace(".", "").replace(",", ".") if "," in amount else amount,
        FLOAT_PATTERN,
    )
    return None if price is None or math.isinf(price) else price


def _parse_count(text: str) -> int | None:
    count = _parse_number(text, "[0-9]+")
    return None if count is None or count >= 2**31 else int(count)


def _parse_slug(link: str) -> str | None:
    return link.rsplit("/", 2)[-2] if "/" in link else None


_PARSERS = {
    "text": str,
    "number": _parse_number,
    "price": _price,
    "count": _parse_count,
    "slug": _parse_slug,
}


def _parse_json_object(text: str | None) -> dict | None:
    try:
        # `int` rejects NaN and Infinity, which aren't valid JSON.
        parsed = json.loads(text or "", parse_constant=int)
    except (ValueError, RecursionError):
        return None
    return parsed if isinstance(parsed, dict) else None


def _parse_json_member(json_object: dict, field: Field) -> Any:
    value = json_object.get(field.member)
    if value is None:
        return None
    text = (
        value
        if isinstance(value, str)
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )
    if field.type == "number" and not isinstance(value, str):
        return _parse_number(text, FLOAT_PATTERN)
    # Replace unpaired surrogates, which JSON allows but UTF-8 can't encode.
    return _PARSERS[field.type](text.encode(errors="replace").decode())


def _parse_field_value(raw_value: Any, field: Field) -> Any:
    """Parse a field's value from its extracted text, list or JSON object. The result may be empty."""
    if raw_value is None:
        return None
    if field.fields:
        has_required_fields = all(
            entry[subfield.name] is not None
            for entry in raw_value
            for subfield in field.fields
            if subfield.required
        )
        return raw_value if has_required_fields else None
    return (
        _parse_json_member(raw_value, field)
        if field.member
        else _PARSERS[field.type](raw_value)
    )


def _make_record_reader(
    spec: ExtractionSpec,
) -> Callable[[str | bytes | None], Iterator[tuple]]:
    read_page = make_page_reader(spec)
    field_sources = [(field, spec.raw_field(field).name) for field in spec.fields]
    json_field_names = {raw_name for field, raw_name in field_sources if field.member}

    def parse_record(raw_record: dict[str, Any]) -> tuple:
        json_objects = {
            raw_name: _parse_json_object(raw_record.get(raw_name))
            for raw_name in json_field_names
        }
        values = []
        failed_field = None if raw_record["record_no"] else WHOLE_PAGE_SELECTOR
        for field, raw_name in field_sources:
            raw_value = (
                json_objects[raw_name] if field.member else raw_record.get(raw_name)
            )
            parsed_value = _parse_field_value(raw_value, field)
            values.append(None if parsed_value == "" else parsed_value)
            value_to_check = (
                values[-1]
                if not field.may_be_empty
                else raw_value if field.member else parsed_value
            )
            if field.required and value_to_check is None:
                failed_field = failed_field or field.name
        return raw_record["record_no"], *values, failed_field

    return lambda html: map(parse_record, read_page(html))


def register_extraction_udtf(
    spark: SparkSession,
    specs: Iterable[ExtractionSpec] = (),
    name: str = "extract_records",
) -> None:
    """Register the UDTF `name(html, spec)`, which returns the same rows as `records.extract_records`.

    `spec` must be a constant: the name of a bundled spec, the name of one of `specs`, or a new spec as a JSON string.
    """
    specs_by_name = load_bundled_specs() | {spec.name: spec for spec in specs}

    class ExtractRecords:
        read = None

        @staticmethod
        def analyze(html: AnalyzeArgument, spec: AnalyzeArgument) -> AnalyzeResult:
            if spec.value not in specs_by_name and not str(
                spec.value
            ).lstrip().startswith("{"):
                raise ValueError(
                    f"The specification must be a constant: JSON text, or one of {', '.join(specs_by_name)}."
                )
            return AnalyzeResult(
                (specs_by_name.get(spec.value) or parse_spec(spec.value)).schema()
            )

        def eval(self, html: str | bytes | None, spec: str) -> Iterator[tuple]:
            self.read = self.read or _make_record_reader(
                specs_by_name.get(spec) or parse_spec(spec)
            )
            yield from self.read(html)

    # Catalyst only pushes page filters down past the UDTF if it is marked deterministic.
    spark.udtf.register(name, udtf(ExtractRecords, useArrow=True).asDeterministic())


def listing_tiles(pages: DataFrame) -> DataFrame:
    """Return every tile on the listing `pages` with HTTP status 200, using the columns common to all shops.

    Refetched pages and rejected tiles are included, and `price` is the shelf price. Each page is parsed once with its
    shop's spec. The caller's filters on shop, category and date are pushed down, so excluded pages are never parsed.
    """
    register_extraction_udtf(pages.sparkSession, name="extract_shop_tiles")
    return pages.sparkSession.sql(LISTING_TILES, pages=pages)
