"""Tests for the HTML parser. All markup is synthetic, and much of it is intentionally malformed."""

from hypothesis import given, settings
from hypothesis import strategies as st

from aislemeter.analytics.crawls import parse_fetches
from aislemeter.sources.markup import Page
from tests.brute_force.tree import parse
from tests.builders import make_fetch, shop_b_tile_html
from tests.support import make_df

FRAGMENTS = [
    "<div class='a b'>",
    '<DIV Class="b" data-x="1 > 0">',
    "<p id=x/ hidden>",
    "<p\ntitle = 'd&#39;ouro &amp;quot;'>",
    "<span/>",
    '<img src="a.jpg" alt="">',
    "<br />",
    "</div>",
    "</P >",
    "</img>",
    "<!-- <div> -->",
    "<!DOCTYPE html>",
    "<script type='x'>'<p></div>'</script>",
    " um ",
    "&nbsp;dois&euro;\n",
    "<0,2 ",
    "a & b",
]


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_parser_matches_standard_library_parser(markup):
    page = Page(markup)
    actual = [
        (
            element.tag,
            {name: element.attribute(name) for name in element.attributes},
            len(page.inside(element)),
            page.text(element),
            page.tight_text(element),
        )
        for element in page.inside(page.root)
    ]
    expected = [
        (
            node.tag,
            node.attributes,
            len(node.elements()),
            node.text(),
            node.tight_text(),
        )
        for node in parse(markup).elements()
    ]
    assert actual == expected


def test_ignores_truncated_tag():
    page = Page('<div class="a">texto<div class="a" title="sem fim <p>')
    assert [page.text(element) for element in page.inside(page.root)] == ["texto"]


def test_deep_nesting_does_not_hit_recursion_limit():
    page = Page("<div>" * 50_000 + "<p class='x'>fundo")
    assert page.text(page.find(page.root, "div", "p.x")) == "fundo"


def test_overlong_character_reference_does_not_drop_tiles(spark):
    prices = ["&#" + "9" * 5000 + ";", "1&#" + "0" * 5000 + "8364;", "2€"]
    page = make_fetch(
        "shop_b",
        "a",
        1,
        *[shop_b_tile_html(str(i), price=price) for i, price in enumerate(prices)],
    )
    (parsed,) = parse_fetches(make_df(spark, "listing_pages", [page])).collect()
    assert [tile.product_price for tile in parsed.tiles] == ["\ufffd", "1€", "2€"]


def test_tag_cache_is_shared_across_pages_and_bounded():
    def parse_attributes(markup):
        page = Page(markup)
        return page.find(page.root, "div").attributes

    short_tag = '<div class="grelha">'
    long_tag = f'<div title="{"x" * 1000}">'
    cached = parse_attributes(f"{short_tag}um")
    assert parse_attributes(f"{short_tag}dois") is cached
    assert parse_attributes(long_tag) is not parse_attributes(long_tag)
    Page("".join(f"<p id={i}></p>" for i in range(10_000)))
    reparsed = parse_attributes(short_tag)
    assert reparsed == cached and reparsed is not cached
