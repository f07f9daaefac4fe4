"""Tests for spec-driven extraction via the DataFrame and SQL APIs. shop_d and its pages are synthetic."""

import json
import re
from html import escape

import pytest
from pyspark.errors import AnalysisException
from aislemeter.cli import main
from aislemeter.jobs.records import write_records
from aislemeter.sources.specs import load_spec, parse_spec
from aislemeter.sources.tables import read_table
from aislemeter.sql import listing_tiles, register_extraction_udtf
from tests.brute_force.listings import listing_tiles_by_sql
from tests.brute_force.values import select_columns
from tests.support import assert_same_rows

SHOP_D_CONFIG = {
    "name": "shop_d",
    "record": "main article.item",
    "fields": [
        {
            "name": "sku",
            "place": "a[href]",
            "skip_missing": True,
            "type": "slug",
            "required": True,
        },
        {"name": "url", "place": "a[href]", "skip_missing": True},
        {
            "name": "price",
            "place": "p.cost",
            "tight": True,
            "type": "price",
            "required": True,
        },
        {"name": "title", "place": "h2", "required": True, "may_be_empty": True},
        {
            "name": "stock",
            "place": "[data-facts]",
            "member": "in.stock",
            "type": "count",
        },
        {"name": "weight", "place": "[data-facts]", "member": "kg", "type": "number"},
        {"name": "origin", "place": "[data-facts]", "member": "from"},
        {
            "name": "tags",
            "place": "li",
            "fields": [
                {"name": "id", "place": "[id]", "required": True},
                {"name": "x"},
            ],
        },
    ],
}


def build_item_html(
    facts="{}", link="/p/sal/", cost="<b>1.249</b> ,99 €/kg", rest="<h2> Sal </h2>"
):
    inner_html = (
        f'<a name="x"></a><a href="{link}"></a><p class="cost">{cost}</p>{rest}'
    )
    return f'<article class="item" data-facts="{escape(facts)}">{inner_html}</article>'


DEFAULT_RECORD = {"sku": "sal", "url": "/p/sal/", "price": 1249.99, "title": "Sal"}
DEFAULT_RECORD |= {
    "stock": None,
    "weight": None,
    "origin": None,
    "tags": [],
    "failed_field": None,
}
# Each case is (record markup, expected overrides of DEFAULT_RECORD).
ITEM_CASES = [
    (
        build_item_html('{"in.stock": 7, "kg": 1e-1, "from": "Açores"}'),
        {"stock": 7, "weight": 0.1, "origin": "Açores"},
    ),
    (
        build_item_html('{"in.stock": "007", "kg": "-2.5", "from": 12}'),
        {"stock": 7, "weight": -2.5, "origin": "12"},
    ),
    (build_item_html('{"in.stock": 2147483648, "kg": "1e2", "from": ""}'), {}),
    (
        build_item_html('{"in.stock": -1, "kg": true, "from": [1, {"a": null}]}'),
        {"origin": '[1,{"a":null}]'},
    ),
    (build_item_html('{"kg": NaN, "from": "x"}'), {}),
    (build_item_html('{"from": "meio \\ud800"}'), {"origin": "meio ?"}),
    (build_item_html('[{"from": "x"}]' + "[" * 5000), {}),
    (
        build_item_html(rest="<h2></h2><ul><li id=''>Bio</li></ul>"),
        {"title": None, "tags": [{"id": "", "x": "Bio"}]},
    ),
    (
        build_item_html(rest="<ul><li>Bio</li></ul>"),
        {"title": None, "tags": None, "failed_field": "title"},
    ),
    (
        build_item_html(link="/", cost="1e999"),
        {"sku": None, "url": "/", "price": None, "failed_field": "sku"},
    ),
    (build_item_html(cost="Esgotado"), {"price": None, "failed_field": "price"}),
]


@pytest.fixture(scope="module")
def session(spark, data_dirs):
    isolated_session = spark.newSession()
    register_extraction_udtf(isolated_session)
    read_table(isolated_session, data_dirs["odd"], "listing_pages").createTempView(
        "listing_pages"
    )
    return isolated_session


def test_new_shop_requires_only_a_spec(session, tmp_path):
    markup = f"{build_item_html()}<main>{''.join(item_html for item_html, _ in ITEM_CASES)}</main>"
    pages_df = session.createDataFrame(
        [("/grelha", markup), ("/nada", None)], "url string, body string"
    )
    expected = [
        {"page_url": "/grelha", "record_no": record_no} | DEFAULT_RECORD | overrides
        for record_no, (_, overrides) in enumerate(ITEM_CASES, 1)
    ]

    (tmp_path / "shop_d.json").write_text(json.dumps(SHOP_D_CONFIG))
    records = write_records(
        pages_df, load_spec(str(tmp_path / "shop_d.json")), str(tmp_path), html="body"
    )
    assert_same_rows(records.rejected, [row for row in expected if row["failed_field"]])
    assert_same_rows(
        records.kept,
        [
            select_columns(row, *list(row)[:-1])
            for row in expected
            if not row["failed_field"]
        ],
    )

    pages_df.createTempView("shop_d_pages")
    query = "SELECT page.url AS page_url, item.* FROM shop_d_pages AS page, LATERAL extract_records(body, ?) AS item"
    assert_same_rows(session.sql(query, args=[json.dumps(SHOP_D_CONFIG)]), expected)


def test_listing_tiles_view_pushes_down_shop_and_date_filters(session, capsys):
    listing_tiles(session.table("listing_pages")).createTempView("listing_tiles")
    query = "SELECT price FROM listing_tiles WHERE source = 'shop_b' AND run_date = DATE '2026-03-02'"
    session.sql(query).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(run_date,2026-03-02)" in plan and "EqualTo(source,shop_b)" in plan
    assert "Exchange" not in plan and len(re.findall(r"\) ArrowEvalPython", plan)) == 1


def test_cli_exposes_listing_tiles_view(spark, data_dirs, capsys):
    main(
        [
            "sql",
            "--data",
            data_dirs["odd"],
            "SELECT count(*) || ' tiles' AS found FROM listing_tiles",
        ]
    )
    assert (
        f"|{len(list(listing_tiles_by_sql(data_dirs['odd'])))} tiles|"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "fields, complaint",
    [
        ([], "no fields"),
        ([{"name": "a"}, {"name": "A"}], "two fields of one name"),
        ([{"name": "record_no"}], "can't be called"),
        ([{"name": "a", "place": "div > a"}], "place of a"),
        ([{"name": "a", "type": "date"}], "type of a"),
        ([{"name": "a", "requierd": True}], "requierd"),
        ([{"name": "a", "fields": [{"name": "b", "type": "count"}]}], "plain text"),
        (
            [
                {"name": "a", "member": "m"},
                {"name": "b", "member": "m", "type": "number"},
            ],
            "both",
        ),
    ],
)
def test_rejects_invalid_spec(fields, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_spec(json.dumps({"name": "faulty", "record": "li", "fields": fields}))


def test_sql_rejects_non_constant_spec(session):
    with pytest.raises(AnalysisException, match="must be a constant"):
        session.sql(
            "SELECT * FROM listing_pages, LATERAL extract_records(html, source)"
        )
