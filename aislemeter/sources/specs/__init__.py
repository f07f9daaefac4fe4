"""Specifications: data that says which element of a page is a record, and where and what each of its fields is.

A specification is a JSON object with the attributes of `Spec`, whose fields are objects with those of `Field`. The ones
beside this file describe the three shops' product tiles, the `links` of any page and the `offers` of a plain grid.
"""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from aislemeter.sources.markup import Element, Page

# A number is like '-1.50', a price like '1.234,56€ / UN', a count all digits and a slug a link's last folder.
FIELD_TYPES = {
    "text": StringType(),
    "number": DoubleType(),
    "price": DoubleType(),
    "count": IntegerType(),
    "slug": StringType(),
}
# What is to blame for a page that can't be read at all. Its one record has the number 0.
WHOLE_PAGE_SELECTOR = "html"

_NAME_PATTERN = r"(?!(?i:record_no|failed_field)\Z)[A-Za-z][A-Za-z0-9_]*"
_SELECTOR_PATTERN = r"[a-z][a-z0-9-]*(?:\.[^\s.\[\]]+)?"
_SELECTOR_CHAIN_PATTERN = rf"{_SELECTOR_PATTERN}(?: {_SELECTOR_PATTERN})*"
_LOCATOR_PATTERN = rf"({_SELECTOR_CHAIN_PATTERN})?(?:\[([^\sA-Z=\[\]]+)\])?"


def _require(holds: object, message: str) -> None:
    if not holds:
        raise ValueError(message)


def _are_distinct(names: Sequence[str]) -> bool:
    return len({name.lower() for name in names}) == len(names)


@dataclass(frozen=True)
class Field:
    """One column of a record, of one of the `TYPES`. A missing, empty or unreadable value is null.

    In its `place`, 'div.box a[href]' is the attribute href, untrimmed, of the first `a` in the record's first `div`
    with the class word box. '[href]' is the record's own attribute. Without an attribute it is the element's trimmed
    text, or if it is `tight` each piece of that trimmed and then joined. With `skip_missing`, elements that lack the
    attribute are passed over. With a `member`, the place holds a JSON object, and the value is that member of it.

    With `fields` of its own, which are plain text, it is a list with an entry for every element at its place. An
    entry that lacks a required one makes the list unreadable.

    A null rejects the record if the field is `required`, unless it `may_be_empty` and its place is there and readable.
    """

    name: str
    place: str = ""
    type: str = "text"
    required: bool = False
    may_be_empty: bool = False
    tight: bool = False
    skip_missing: bool = False
    member: str | None = None
    fields: tuple["Field", ...] = ()

    def __post_init__(self) -> None:
        _require(
            re.fullmatch(_NAME_PATTERN, self.name),
            f"A field can't be called {self.name!r}.",
        )
        _require(
            re.fullmatch(_LOCATOR_PATTERN, self.place),
            f"The place of {self.name} isn't like 'div.box a[href]'.",
        )
        _require(
            self.type in FIELD_TYPES,
            f"The type of {self.name} must be one of {', '.join(FIELD_TYPES)}.",
        )
        _require(
            self.member is None or re.fullmatch("[^`]+", self.member),
            f"The member of {self.name} is no name.",
        )
        if self.fields:
            is_plain = all(
                field.type == "text" and field.member is None
                for field in (self, *self.fields)
            )
            is_flat = not any(field.fields for field in self.fields)
            _require(
                is_plain and is_flat,
                f"The entries of the list {self.name} must be plain text.",
            )
            _require(
                _are_distinct([field.name for field in self.fields]),
                f"{self.name} has two fields of one name.",
            )

    @property
    def raw_type(self) -> DataType:
        """The type of what is lifted from the page: text, or a list of entries."""
        entry = StructType(
            [StructField(field.name, StringType()) for field in self.fields]
        )
        return ArrayType(entry) if self.fields else StringType()

    @property
    def data_type(self) -> DataType:
        """The type of its column."""
        return self.raw_type if self.fields else FIELD_TYPES[self.type]


@dataclass(frozen=True)
class ExtractionSpec:
    """Every element that matches `record` is a record with these `fields`; 'nav li' is every li in the first nav."""

    name: str
    record: str
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        _require(
            re.fullmatch(_NAME_PATTERN, self.name),
            f"A specification can't be called {self.name!r}.",
        )
        _require(
            re.fullmatch(_SELECTOR_CHAIN_PATTERN, self.record),
            f"The record of {self.name} isn't like 'div.product'.",
        )
        _require(self.fields, f"{self.name} has no fields.")
        _require(
            _are_distinct([field.name for field in self.fields]),
            f"{self.name} has two fields of one name.",
        )
        for raw in self.raw_fields():
            texts, numbers = self.members(raw)
            _require(
                _are_distinct(texts + numbers),
                f"A member at {raw.place} is read both as a number and as text.",
            )

    def raw_field(self, field: Field) -> Field:
        """The first field that stands in the same place. A place is lifted from the page once, under that name."""

        def reading(own: Field) -> tuple:
            return own.place, own.tight, own.skip_missing, own.fields

        return next(other for other in self.fields if reading(other) == reading(field))

    def raw_fields(self) -> list[Field]:
        """One field for each distinct place."""
        return list(dict.fromkeys(map(self.raw_field, self.fields)))

    def members(self, raw: Field) -> tuple[list[str], list[str]]:
        """The members of the JSON in the place of `raw` that are read from text, and those read as numbers."""
        own = [
            field
            for field in self.fields
            if field.member and self.raw_field(field) == raw
        ]
        texts = {field.member for field in own if field.type != "number"}
        return sorted(texts), sorted(
            {field.member for field in own if field.type == "number"}
        )

    def schema(self) -> StructType:
        """The columns of a record."""
        fields = [StructField(field.name, field.data_type) for field in self.fields]
        return StructType(
            [
                StructField("record_no", IntegerType()),
                *fields,
                StructField("failed_field", StringType()),
            ]
        )


def _from_dict(kind: type, data: Mapping[str, Any]) -> Any:
    return kind(
        **{
            **data,
            "fields": tuple(_from_dict(Field, own) for own in data.get("fields", ())),
        }
    )


def parse_spec(text: str) -> ExtractionSpec:
    """Read and check a specification in JSON."""
    try:
        return _from_dict(ExtractionSpec, json.loads(text))
    except (TypeError, AttributeError, json.JSONDecodeError) as error:
        raise ValueError(f"This is no specification: {error}") from error


def load_bundled_specs() -> dict[str, ExtractionSpec]:
    """The specifications that come with the library, by name."""
    return {
        path.stem: parse_spec(path.read_text("utf-8"))
        for path in sorted(Path(__file__).parent.glob("*.json"))
    }


def load_spec(name_or_path: str) -> ExtractionSpec:
    """A bundled specification, or the one in a local file. Executors don't need the file."""
    return load_bundled_specs().get(name_or_path) or parse_spec(
        Path(name_or_path).read_text("utf-8")
    )


def _find_matches(
    page: Page, scope: Element, selectors: Sequence[str]
) -> Iterable[Element]:
    return (
        page.find_all(page.find(scope, *selectors[:-1]), selectors[-1])
        if selectors
        else [scope]
    )


def find_records(page: Page, spec: ExtractionSpec) -> list[Element]:
    """The elements that are records, nested ones too, in page order."""
    return list(_find_matches(page, page.root, spec.record.split()))


def _make_field_reader(field: Field) -> Callable[[Page, Element], Any]:
    path, attribute = re.fullmatch(_LOCATOR_PATTERN, field.place).groups("")
    selectors = path.split()
    skip_missing = field.skip_missing
    is_tight = field.tight
    if field.fields:
        read_entry = make_raw_reader(field.fields)
        return lambda page, record: [
            read_entry(page, element)
            for element in _find_matches(page, record, selectors)
        ]

    steps = [selector.partition(".") for selector in selectors]

    def read(page: Page, record: Element) -> str | None:
        element = record
        for tag, _, word in steps:
            if (element := page.first(element, tag, word)) is None:
                return None
        if not attribute:
            return page.tight_text(element) if is_tight else page.text(element)
        if skip_missing and attribute not in element.attributes:
            element = next(
                (
                    own
                    for own in _find_matches(page, record, selectors)
                    if attribute in own.attributes
                ),
                None,
            )
        return element and element.attribute(attribute)

    return read


def make_raw_reader(
    fields: Sequence[Field],
) -> Callable[[Page, Element], dict[str, Any]]:
    """Lifts the raw values of `fields` from a record: None where a place is missing, and '' where it is empty."""
    readers = {field.name: _make_field_reader(field) for field in fields}
    return lambda page, record: {
        name: read(page, record) for name, read in readers.items()
    }


def make_page_reader(
    spec: ExtractionSpec,
) -> Callable[[str | bytes | None], list[dict[str, Any]]]:
    """Lifts the raw records from a page's HTML, each with its record_no. An unreadable page gives only a number 0."""
    read_record = make_raw_reader(spec.raw_fields())

    def read(markup: str | bytes | None) -> list[dict[str, Any]]:
        try:
            page = Page(
                markup
                if isinstance(markup, str)
                else str(markup or b"", "utf-8", "replace")
            )
            records = enumerate(find_records(page, spec), 1)
            return [
                {"record_no": number, **read_record(page, record)}
                for number, record in records
            ]
        except ValueError:
            return [{"record_no": 0}]

    return read
