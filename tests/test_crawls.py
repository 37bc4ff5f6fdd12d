"""Tests for page extraction and crawl rules against a reference built on ``html.parser``."""

import csv
import random
from html.parser import HTMLParser
from operator import itemgetter

import pytest
import regex
from reviewlens.sources.pages import records as read_records
from tests.support import (
    index_by,
    evaluate_column_function,
    group_by,
    select_columns,
    rows,
)


class Node:
    def __init__(self, tag=None, attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def find(self, tag, hook=None, css_class=None) -> list["Node"]:
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                hook_matches = hook in (None, child.attributes.get("data-hook"))
                class_matches = css_class in (
                    None,
                    *child.attributes.get("class", "").split(),
                )
                matches += [child] * (
                    child.tag == tag and hook_matches and class_matches
                )
                matches += child.find(tag, hook, css_class)
        return matches

    def first(self, *criteria) -> "Node":
        return (self.find(*criteria) or [Node()])[0]

    def __str__(self):
        return "".join(map(str, self.children))


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node()]

    def handle_starttag(self, tag, attributes):
        node = Node(tag, attributes)
        self.open[-1].children.append(node)
        if tag not in ("br", "img", "meta", "input", "hr", "link"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag != "script":
            self.open[-1].children.append(data)


def strip_whitespace(value) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", str(value))


def reference_parse_records(markup: str | None) -> list[dict]:
    builder = TreeBuilder()
    builder.feed(markup or "")
    builder.close()
    root, records = builder.open[0], []
    for container in root.find("div", "review") or root.find("li", "review"):
        body = container.first("span", "review-body")
        title = container.first("a", "review-title")
        icons = container.find("i", "review-star-rating")
        ratings = [
            span for icon in icons for span in icon.find("span", None, "a-icon-alt")
        ]
        fields = {
            "reviewer": container.first("span", None, "a-profile-name"),
            "rating": (ratings or [""])[0],
            "review": (body.find("span") or [body])[0],
            "colour": strip_whitespace(container.first("a", "format-strip")).split(
                "Colour:"
            )[-1],
            "review_date": strip_whitespace(
                container.first("span", "review-date")
            ).split(" on ")[-1],
            "title": (title.find("span") or [""])[-1],
        }
        review_id = container.attributes.get("id") or title.attributes.get("href", "")
        records.append(
            {"review_id": review_id}
            | {name: strip_whitespace(v) for name, v in fields.items()}
        )
    return records


@pytest.fixture(scope="module")
def pages(stated) -> list[dict]:
    """Return the deduplicated pages in crawl order, each with its parsed ``records``."""
    pages_by_id = {page["page_id"]: dict(page) for page in stated("review_pages")}
    for page in pages_by_id.values():
        page_metadata = select_columns(
            page, "page_id", "crawl_id", "product_code", "page_no"
        )
        numbered = enumerate(reference_parse_records(page["html"]), start=1)
        page["records"] = [
            page_metadata | {"record_no": n} | fields for n, fields in numbered
        ]
    return sorted(pages_by_id.values(), key=itemgetter("page_no", "page_id"))


@pytest.fixture(scope="module")
def walked(pages) -> tuple[list[dict], list[dict]]:
    """Simulate each crawl page by page and return the page log and the collected reviews."""
    log, collected = [], []
    for crawl in group_by(pages, "crawl_id").values():
        seen, stopped = set(), False
        for page in crawl:
            new_records = []
            for record in page["records"]:
                dedup_key = f"{record['review_id']}_{record['review'][:50]}"
                new_records += [record] * (dedup_key not in seen)
                seen.add(dedup_key)
            if stopped:
                status = "ignored"
            elif not page["records"]:
                status = "failed" if page["html"] is None else "empty"
            else:
                status, stopped = ("read", False) if new_records else ("stop", True)
                collected += [record for record in new_records if record["review"]]
            log.append(
                select_columns(page, "page_id", "crawl_id", "page_no")
                | {"records": len(page["records"]), "new_records": len(new_records)}
                | {
                    "repeated_records": len(page["records"]) - len(new_records),
                    "status": status,
                }
            )
    return log, collected


def test_parser_matches_reference_on_random_markup(spark):
    # Generate synthetic pages whose tags are opened and closed at random.
    hooks_by_tag = {
        "div": ["review", "other"],
        "li": ["review"],
        "span": ["review-body", "review-date"],
        "a": ["review-title", "format-strip"],
        "i": ["review-star-rating"],
    }
    fragments = [
        f'<{tag} href="/a" data-hook="{hook}">'
        for tag in hooks_by_tag
        for hook in hooks_by_tag[tag]
    ]
    fragments += [f"</{tag}>" for tag in hooks_by_tag] + [
        "<span>",
        "<span/>",
        "<br>",
        "<!-- <span> -->",
    ]
    fragments += [
        "<span class='x a-icon-alt'>",
        "<span class=a-profile-name>",
        "<script><i></script>",
    ]
    fragments += ["one ", " on ", "Colour: ", "&amp;", "&#160;", " < 2"]
    rng = random.Random(11)
    markup = ["".join(rng.choices(fragments, k=50)) for _ in range(2_000)]
    assert evaluate_column_function(spark, read_records, markup) == [
        reference_parse_records(page) for page in markup
    ]
