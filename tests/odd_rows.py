"""Edge-case rows to add to the input tables. All texts, names and pages are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import SCHEMAS

# 30 minutes before month end in UTC, which is already the next month in time zones further east.
BASE_TIMESTAMP = datetime(2025, 4, 30, 23, 30, tzinfo=UTC)

HINDI = "यह बहुत अच्छा है"
UNTRANSLATED_HINDI = "यह भी ठीक नहीं है"

TEXTS = [
    None,
    "",
    " \t\N{NO-BREAK SPACE}\N{EM SPACE}\r\n",
    "\N{ZERO WIDTH SPACE}",
    "😍🥰",
    "ok",
    "a  b",
    ".",
    ". . . . .",
    "! ? ! ? !",
    "good",
    "good",
    "Good",
    "good ",
    "the. it. is. a.",
    "Good battery. Good battery. Good battery. Good battery.",
    "not very good but really not bad!!!!!! but bad???",
    "barely acceptable?? no no no great",
    "<b>bold</b> < 2 weeks\n> 5 hours <unclosed and http://x.example/a www.b.example awww so",
    "1,299 or 2.5, ,5 a,b good.but wait... what.. end...",
    'she said "hi", twice \\ ""\r\nnext line\rlast\\',
    "men women batteries boxes knives buses lenses s ies",
    "battery",
    "battery screen. screen battery battery is not good. the price is the best price",
    "zed zed audio works zed audio zed audio works inc",
    HINDI,
    HINDI + " ",
    UNTRANSLATED_HINDI,
    "la de en un",
    "der die the",
]

RATINGS = [
    None,
    "",
    "4.",
    "0 stars",
    "8 out of 10",
    "x 3",
    "2.25",
    " 3\xa0stars",
    "5 Stars",
]
DATES = [
    None,
    "31 February 2024",
    "29 feb  2024",
    " MAY 5, 2024",
    "2024-1-5",
    "5/13/2024",
    "junk",
]
COLOURS = [None, "", "Crème", "CRÈME", "--", "Fog_Grey", "fog grey 2"]

QUESTIONS = [
    None,
    "  ",
    " QUIT\N{NO-BREAK SPACE}",
    "?",
    "overall?",
    "Summary of the battery battery screen",
    "any PROBLEM with bat?tery",
    "what do people like in the good battery",
    "x y z_battery",
    HINDI,
]


def make_review_html(
    review_id: str, review: str, tag: str = "div", rating: str = "4 stars"
) -> str:
    return (
        f'<{tag} id="{review_id}" data-hook="review"><span class="a-profile-name">Made Up</span>'
        f'<i data-hook="review-star-rating"><span class="a-icon-alt">{rating}</span></i>'
        f'<span data-hook="review-body"><span>{review}</span></span></{tag}>'
    )


PAGES = [
    make_review_html("A", "one")
    + make_review_html("A", "one", rating="1 star")
    + make_review_html("B", ""),
    None,
    "",
    make_review_html("C", "x" * 50 + " first ending", "li")
    + make_review_html("", "no id", "li"),
    make_review_html("D_a", "b")
    + make_review_html("D", "a_b")
    + make_review_html("ignored", "beside a div", "li"),
    f"<!-- {make_review_html('E', 'hidden')} --><script>'{make_review_html('F', 'hidden')}'</script>",
    "<DIV Data-Hook='review' title='a > b'><a data-hook=review-title href='/r?a=1&amp;b=2'>"
    "<span>x<span> inner </span></span></a><span data-hook='review-body'>&nbsp;1 < 2<br/>&lt;b&gt;"
    "</b></span><span data-hook='review-date'>Seen on Mars on 1 May 2024",
    '<ul><li data-hook="review" id="G"><span data-hook="review-body">open</ul>outside',
    make_review_html("C", "x" * 50 + " edited ending"),
    make_review_html("H", "after the stop"),
]

CSV_HEADER = "name,rating,review,colour,date,title"
CSV_FILES = [
    None,
    "",
    CSV_HEADER,
    "name,rating\na,b\n",
    f'\N{BYTE ORDER MARK}\r\n{CSV_HEADER}\r\n\r\na,"","x\r\n\r\n""y"",z",b"c, d\\,e\rf\r\n,,,,,\n',
    f'{CSV_HEADER}\n1,2,3,4,5\n""\n \n1,2,3,4,5,6,7\n1,2,3,4,"5"x,6\n1,2,3,4,5,"never\nclosed,\n',
]

IOB_SEQUENCES = [
    None,
    [],
    ["I-GPE", "I-PERSON", "B-GPE", "B-GPE", "I-PERSON", None, "I-GPE"],
    ["b-gpe", "B-", "I-", "O", "I"],
]


def copy_tables_with_edge_cases(source: Path, target: Path) -> str:
    """Copy the tables in ``source`` to ``target``, adding edge-case rows and shuffling row order."""
    edge_cases = _make_edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_cases.get(name, []), table.schema)]
        )
        order = random.Random(name).sample(range(len(table)), len(table))
        pq.write_table(table.take(order), target / f"{name}.parquet")
    return str(target)


def _make_edge_case_rows() -> dict[str, list[dict]]:
    product_texts = [("ODDPRODUCT", text) for text in TEXTS]
    product_texts += [
        ("NOTEXTATAL", None),
        ("ONLYEMOJIS", "😍"),
        ("SAMETWICE1", "good"),
    ]
    product_texts += [("ODDPRODUCT", "Great battery, great price!")] * 200
    reviews = [
        {
            "row_id": (-1) ** n * (10**12 + n),
            "product_code": product,
            "reviewer": [None, "", "Made Up"][n % 3],
            "rating": RATINGS[n % len(RATINGS)] if product != "ONLYEMOJIS" else None,
            "review": text,
            "colour": COLOURS[n % len(COLOURS)],
            "review_date": DATES[n % len(DATES)],
            "scraped_at": BASE_TIMESTAMP + timedelta(days=n % 3),
        }
        for n, (product, text) in enumerate(product_texts)
    ]
    translations = [
        dict(
            zip(
                ("source_text", "source_lang", "translated_text", "translated_at"),
                values,
            )
        )
        for values in [
            (HINDI, "hi", "An old wording.", BASE_TIMESTAMP),
            (
                HINDI,
                "hi",
                "This is very good.",
                BASE_TIMESTAMP + timedelta(microseconds=1),
            ),
            (HINDI, "hi", "this is a tie", BASE_TIMESTAMP + timedelta(microseconds=1)),
            (HINDI, "hi", None, BASE_TIMESTAMP + timedelta(days=1)),
            (UNTRANSLATED_HINDI, "hi", None, BASE_TIMESTAMP),
            (UNTRANSLATED_HINDI, "hi", None, BASE_TIMESTAMP),
            (UNTRANSLATED_HINDI, "es", "From the wrong language.", BASE_TIMESTAMP),
            ("good", "hi", "Not Hindi at all.", BASE_TIMESTAMP),
        ]
    ]
    products = ("ODDPRODUCT", "ONLYEMOJIS", "NOTEXTATAL")
    questions = [
        {
            "question_id": 10**9 + n,
            "product_code": product,
            "question": text,
            "asked_at": BASE_TIMESTAMP,
        }
        for n, (product, text) in enumerate(
            (p, q) for p in products for q in QUESTIONS * 2
        )
    ]
    pages = [
        {
            "page_id": 10**9 - n,
            "crawl_id": 10**9,
            "product_code": "ODDPRODUCT",
            "page_no": n + 1,
            "url": "https://shop.example/made-up",
            "fetched_at": BASE_TIMESTAMP - timedelta(minutes=n),
            "html": html,
        }
        for n, html in enumerate(PAGES)
    ]
    pages.append(pages[1] | {"page_id": 10**9 + 1, "crawl_id": 10**9 + 1})
    files = [
        {
            "file_id": 10**9 + n,
            "product_code": "ODDPRODUCT",
            "file_name": "made-up.csv",
            "delivered_at": BASE_TIMESTAMP,
            "csv_text": text,
        }
        for n, text in enumerate(CSV_FILES)
    ]
    sentences = [
        {
            "sentence_id": 10**9 + n,
            "tokens": tags
            and [{"word": f"W{i}", "iob": tag} for i, tag in enumerate(tags)],
        }
        for n, tags in enumerate(IOB_SEQUENCES)
    ]
    tokens_with_nulls = [
        {"word": None, "iob": "B-GPE"},
        {"word": "x", "iob": "I-GPE"},
        None,
        {"iob": "I-GPE"},
    ]
    return {
        "reviews": reviews,
        "translations": translations,
        "questions": questions * 2,
        "review_pages": pages * 2,
        "review_exports": files * 2,
        "tagged_sentences": [
            *sentences,
            {"sentence_id": -1, "tokens": tokens_with_nulls},
        ],
        "documents": [
            {"doc_id": -n, "text": text, "lang": lang}
            for n, (text, lang) in enumerate(
                [(None, "en"), (" ab ", "de"), ("the of", None)], 1
            )
        ],
        "entity_names": [
            {"phrase": phrase, "entity_type": "ORGANIZATION"}
            for phrase in (
                "zed",
                "zed audio works",
                "works zed",
                "audio zed audio works inc",
            )
        ],
    }
