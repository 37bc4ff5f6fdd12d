"""Review extraction from stored HTML crawl pages.

Each crawl keeps the first occurrence of each record, up to its first page of only duplicates.
No window partition spans a whole crawl, so crawls of any length are distributed across the cluster.

Real pages have nested and unclosed elements, and markup-like text in comments and scripts, which a
single regular expression over the page cannot handle. Each page is therefore parsed tag by tag in
an Arrow UDF, defined at the end of this module; Spark handles all cross-page logic.
"""

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators import scaling
from reviewlens.sources import schemas, storage
from reviewlens.sources.deliveries import BYTE_ORDER_MARK, CSV_DIALECT

RECORD_FIELDS = (
    "review_id",
    "reviewer",
    "rating",
    "review",
    "colour",
    "review_date",
    "title",
)
RECORD_COLUMNS = (
    "page_id",
    "record_no",
    "crawl_id",
    "product_code",
    "page_no",
    *RECORD_FIELDS,
)

# Length of the text prefix in the deduplication key; edits beyond it do not create a new review.
DEDUP_PREFIX_LENGTH = 50

# Groups: raw-text element, closing slash, tag name, attributes, and the '>' if the tag is complete.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(>?)
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# HTML elements that have no closing tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Unicode whitespace; str.strip() alone would also remove four control characters.
_WHITESPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def extract_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every review record, with its seven fields, from the stored HTML pages."""
    pages = spark.read.schema(schemas.REVIEW_PAGES).parquet(
        f"{data_dir}/review_pages.parquet"
    )
    return _explode_records(_parse_pages(pages))


def scrape_pages_to_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the reviews collected by each crawl and export them as CSV, partitioned by product."""
    pages = spark.read.schema(schemas.REVIEW_PAGES).parquet(
        f"{data_dir}/review_pages.parquet"
    )
    _, new_records = process_crawl_pages(pages)
    new_records = new_records.checkpoint()
    has_text = F.col("review") != ""
    reviews = new_records.filter(has_text)

    version = storage.new_version_path(
        f"{output_dir or storage.create_scratch_dir(spark)}/review_export"
    )
    (
        # Range partitioning puts a small product in one file and splits a large one across several.
        reviews.repartitionByRange("product_code", "page_id")
        .select(
            "product_code",
            # Spark writes no byte order mark, so prepend it to the first header column.
            F.col("reviewer").alias(f"{BYTE_ORDER_MARK}name"),
            "rating",
            "review",
            "colour",
            F.col("review_date").alias("date"),
            "title",
        )
        .write.options(**CSV_DIALECT)
        .partitionBy("product_code")
        .csv(f"{version}/csv")
    )
    report = new_records.agg(
        F.count("*").alias("new_records"), F.count_if(has_text).alias("with_text")
    )
    report.write.json(f"{version}/report")
    return reviews


def crawl_page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, new and duplicate record counts per page, marking each crawl's stop page."""
    pages = spark.read.schema(schemas.REVIEW_PAGES).parquet(
        f"{data_dir}/review_pages.parquet"
    )
    page_log, _ = process_crawl_pages(pages)
    status = (
        F.when(F.col("after_stop"), "ignored")
        .when(F.col("failed"), "failed")
        .when(F.col("records") == 0, "empty")
        .when(F.col("new_records") == 0, "stop")
        .otherwise("read")
    )
    return page_log.select(
        "page_id",
        "crawl_id",
        "page_no",
        "records",
        "new_records",
        (F.col("records") - F.col("new_records")).alias("repeated_records"),
        status.alias("status"),
    )


def crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, distinct reviewer name count and rating distribution per crawl."""
    pages = spark.read.schema(schemas.REVIEW_PAGES).parquet(
        f"{data_dir}/review_pages.parquet"
    )
    _, new_records = process_crawl_pages(pages)
    reviews = new_records.filter(F.col("review") != "")
    reviewer_counts = reviews.groupBy("crawl_id").agg(
        F.count_distinct("reviewer").alias("unique_reviewers")
    )
    rating_counts = (
        reviews.groupBy("crawl_id", "rating")
        .agg(F.count("*").alias("reviews"))
        .groupBy("crawl_id")
        .agg(
            F.sum("reviews").alias("total_reviews"),
            F.sort_array(F.collect_list(F.struct("rating", "reviews"))).alias(
                "ratings"
            ),
        )
    )
    return (
        pages.select("crawl_id")
        .distinct()
        .join(rating_counts, "crawl_id", "left")
        .join(reviewer_counts, "crawl_id", "left")
        .fillna(0, ["total_reviews", "unique_reviewers"])
        .withColumn("ratings", F.coalesce("ratings", F.array()))
        .select("crawl_id", "total_reviews", "unique_reviewers", "ratings")
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Return one row of ``records`` per page. Parse before deduplicating to avoid shuffling HTML."""
    return (
        scaling.spread(pages, "page_id")
        .select(
            "page_id",
            "crawl_id",
            "product_code",
            "page_no",
            F.col("html").isNull().alias("failed"),
            records(F.col("html")).alias("records"),
        )
        .dropDuplicates(["page_id"])
    )


def _explode_records(parsed_pages: DataFrame) -> DataFrame:
    return (
        parsed_pages.select("*", F.posexplode("records").alias("place", "record"))
        .select("*", (F.col("place") + 1).alias("record_no"), "record.*")
        .select(*RECORD_COLUMNS)
    )


def process_crawl_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-page record counts and the deduplicated records up to each crawl's stop page."""
    storage.ensure_checkpoint_dir(pages.sparkSession)
    parsed_pages = _parse_pages(pages).checkpoint()

    dedup_key = F.concat(
        "review_id", F.lit("_"), F.substring("review", 1, DEDUP_PREFIX_LENGTH)
    )
    window = Window.partitionBy("crawl_id", dedup_key).orderBy(
        "page_no", "page_id", "record_no"
    )
    deduplicated = (
        _explode_records(parsed_pages)
        .withColumn("sighting_no", F.row_number().over(window))
        .filter(F.col("sighting_no") == 1)
        .drop("sighting_no")
        .checkpoint()
    )
    page_counts = (
        parsed_pages.withColumn("records", F.size("records"))
        .join(deduplicated.groupBy("page_id").count(), "page_id", "left")
        .withColumn("new_records", F.coalesce("count", F.lit(0)).cast("int"))
    )
    page_position = F.struct("page_no", "page_id")
    stop_pages = (
        page_counts.filter((F.col("records") > 0) & (F.col("new_records") == 0))
        .groupBy("crawl_id")
        .agg(F.min(page_position).alias("stop"))
        .checkpoint()
    )
    after_stop = F.col("stop").isNotNull() & (page_position > F.col("stop"))
    page_log = scaling.skew_safe_join(
        page_counts, stop_pages, ["crawl_id"], "left", ["page_id"]
    )
    new_records = scaling.skew_safe_join(
        deduplicated, stop_pages, ["crawl_id"], "left", ["page_id"]
    )
    return (
        page_log.withColumn("after_stop", after_stop),
        new_records.filter(~after_stop).select(*RECORD_COLUMNS),
    )


# Single-page HTML parsing


def records(html: Column) -> Column:
    """Parse a page's review records in document order; missing fields default to ''."""
    fields = ", ".join(f"{name}: string" for name in RECORD_FIELDS)

    @F.arrow_udf(f"array<struct<{fields}>>")
    def read_records(pages: pa.Array) -> pa.Array:
        record_type = pa.struct([(name, pa.string()) for name in RECORD_FIELDS])
        return pa.array(
            [_Page(page.as_py() or "").records() for page in pages],
            pa.list_(record_type),
        )

    return read_records(html)


class _Element:
    """An HTML element with the index ranges of its descendant elements and text nodes."""

    def __init__(self, name: str, attributes: dict, first_child: int, first_text: int):
        self.name, self.attributes = name, attributes
        self.role = (name, attributes.get("data-hook"))
        self.first_child = self.child_end = first_child
        self.first_text = self.text_end = first_text


class _Page:
    """A parsed page, stored as flat lists of elements and text nodes in document order."""

    def __init__(self, html: str):
        tokens = _MARKUP_PATTERN.split(html)
        self.texts = tokens[::6]
        self.elements = elements = []
        open_elements, attr_cache = [], {}
        tags = zip(tokens[2::6], tokens[3::6], tokens[4::6], tokens[5::6])
        for next_text, (closing_slash, name, attributes, tag_end) in enumerate(
            tags, start=1
        ):
            if not tag_end:
                continue
            name = name.lower()
            if closing_slash:
                self._close(open_elements, name, next_text)
                continue
            if attributes not in attr_cache:
                attr_cache[attributes] = _parse_attributes(attributes)
            elements.append(
                _Element(name, attr_cache[attributes], len(elements) + 1, next_text)
            )
            if name not in _VOID_TAGS and attributes[-2:] not in (
                "/",
                " /",
                '"/',
                "'/",
            ):
                open_elements.append(elements[-1])
        for element in open_elements:
            element.child_end, element.text_end = len(elements), len(self.texts)

    def _close(self, open_elements: list, name: str, next_text: int) -> None:
        """Close the innermost open ``name`` element and any unclosed descendants."""
        for depth in range(len(open_elements) - 1, -1, -1):
            if open_elements[depth].name == name:
                for element in open_elements[depth:]:
                    element.child_end, element.text_end = len(self.elements), next_text
                del open_elements[depth:]
                return

    def records(self) -> list[tuple]:
        containers = [elem for elem in self.elements if elem.role == ("div", "review")]
        containers = containers or [
            elem for elem in self.elements if elem.role == ("li", "review")
        ]
        return [self._fields(container) for container in containers]

    def _fields(self, container: _Element) -> tuple:
        descendants = self.elements[container.first_child : container.child_end]
        first_by_role = {elem.role: elem for elem in reversed(descendants)}
        body = first_by_role.get(("span", "review-body"))
        title = first_by_role.get(("a", "review-title"))
        icons = [
            elem for elem in descendants if elem.role == ("i", "review-star-rating")
        ]
        rating_spans = (
            span for icon in icons for span in self._spans(icon, "a-icon-alt")
        )
        title_spans = list(self._spans(title))
        return (
            container.attributes.get("id")
            or (title.attributes.get("href", "") if title else ""),
            self._text(next(self._spans(container, "a-profile-name"), None)),
            self._text(next(rating_spans, None)),
            self._text(next(self._spans(body), body)),
            _substring_after_last(
                "Colour:", self._text(first_by_role.get(("a", "format-strip")))
            ),
            _substring_after_last(
                " on ", self._text(first_by_role.get(("span", "review-date")))
            ),
            self._text(title_spans[-1] if title_spans else None),
        )

    def _spans(
        self, parent: _Element | None, css_class: str | None = None
    ) -> Iterator[_Element]:
        for elem in (
            self.elements[parent.first_child : parent.child_end] if parent else ()
        ):
            if elem.name == "span":
                if (
                    css_class is None
                    or css_class in elem.attributes.get("class", "").split()
                ):
                    yield elem

    def _text(self, element: _Element | None) -> str:
        text_nodes = (
            self.texts[element.first_text : element.text_end] if element else ()
        )
        return "".join(map(unescape, text_nodes)).strip(_WHITESPACE)


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): unescape(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
            source
        )
    }


def _substring_after_last(separator: str, text: str) -> str:
    return text.rpartition(separator)[2].strip(_WHITESPACE)
