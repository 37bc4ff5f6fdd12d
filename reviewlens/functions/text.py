"""Column expressions for cleaning and tokenizing review text and parsing ratings and dates.

No pattern backtracks further than one word or repeats a group recursively, so matching takes linear
time and constant stack depth on any input. Some patterns start with a lookahead or an explicit
character list because Java's regex engine rejects non-matching positions fastest in that form.
"""

from collections.abc import Callable
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"

# A single-line tag. An unclosed '<' is captured and restored, so it is scanned only once.
MARKUP = r"(?=<)(?:<[^>\n]*+>|(<[^>\n]*+))"
LINK = rf"(?=[hw])(?:http|www[^\n]){NOT_SPACE}+"
SPECIAL_CHARACTER = rf"[^{ascii_letters}{digits} .,!?](?<!{SPACE})"
# After special characters are removed, anything other than visible ASCII is whitespace.
IRREGULAR_SPACE = r"[^!-~](?:[^!-~]+|(?<! ))"

# A space after '!', '?', or a period that neither follows a period nor starts the sentence.
SENTENCE_END = r" (?<=[!?] |(?!\G)(?<=[^.])\. )"
# Word tokens include commas before digits and periods that do not end the sentence.
TOKEN = r"(?! )(?:(?:\w+|,(?=\d)|\.{2,}+(?!\z)|\.(?![. ]|\z))++|\.+|[,!?])"

NUMBER = r"([0-9]++\.?+[0-9]*+)"
RATING_PATTERNS = (
    rf"(?<![0-9]){NUMBER}{SPACE}*+out of",
    rf"\A{SPACE}*+{NUMBER}{SPACE}*+(?:star|\z)",
)

MONTHS = "january february march april may june july august september october november december"
# A full or abbreviated English month name; the group captures the three-letter abbreviation.
MONTH_NAME = (
    "(?=(...))(?i:" + "|".join(f"{name}|{name[:3]}" for name in MONTHS.split()) + ")"
)
DAY = MONTH = "([0-9]{1,2})"
YEAR = "(?!0000)([0-9]{4})"
# Date patterns used by retailers, each mapped to the datetime format of its three capture groups.
DATE_FORMATS = {
    f"{DAY}{SPACE}++{MONTH_NAME}{SPACE}++{YEAR}": "d MMM yyyy",
    f"{MONTH_NAME}{SPACE}++{DAY},{SPACE}++{YEAR}": "MMM d yyyy",
    f"{YEAR}-{MONTH}-{DAY}": "yyyy M d",
    f"{DAY}/{MONTH}/{YEAR}": "d M yyyy",
}


def has_text(text: Column) -> Column:
    """Check that the text is not null, empty or whitespace-only."""
    return text.isNotNull() & text.rlike(NOT_SPACE)


def is_language_detectable(text: Column) -> Column:
    """Check that the trimmed text has at least the three characters language detection needs."""
    return text.isNotNull() & text.rlike(rf"(?s){NOT_SPACE}.{SPACE}*+{NOT_SPACE}")


def strip(text: Column) -> Column:
    """Trim Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def clean_text(text: Column, keep_case: bool = False) -> Column:
    """Normalize text to ASCII letters, digits, single spaces and ``. , ! ?``.

    Removes markup, URLs and emoji, and lowercases the result unless ``keep_case`` is set.
    """
    cleaned = F.regexp_replace(F.coalesce(text, F.lit("")), MARKUP, "$1")
    cleaned = F.regexp_replace(cleaned, LINK, "")
    cleaned = F.regexp_replace(cleaned, SPECIAL_CHARACTER, "")
    cleaned = F.trim(F.regexp_replace(cleaned, IRREGULAR_SPACE, " "))
    return cleaned if keep_case else F.lower(cleaned)


def split_into_sentences(cleaned_text: Column) -> Column:
    """Split cleaned text at each space that follows ``!``, ``?`` or a single period."""
    return F.array_remove(F.split(cleaned_text, SENTENCE_END), "")


def tokenize(cleaned_text: Column) -> Column:
    """Split a cleaned text or sentence into word and punctuation tokens."""
    return F.regexp_extract_all(cleaned_text, F.lit(TOKEN), 0)


def words(cleaned_text: Column, min_length: int = 1) -> Column:
    """Extract alphanumeric words of at least ``min_length`` characters from cleaned text."""
    return F.regexp_extract_all(cleaned_text, F.lit(rf"\w{{{min_length},}}"), 0)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once per row.

    Spark may inline a column's expression wherever it is referenced. Inside the lambda of a
    higher-order function it would then be recomputed per element, which is quadratic in text length.
    """
    return F.transform(F.array(expr), func)[0]


def bigrams(tokens: Column) -> Column:
    """Join adjacent tokens with a space; the result has one element fewer than ``tokens``."""
    return evaluate_once(
        tokens,
        lambda arr: F.transform(
            F.slice(arr, 2, F.size(arr)),
            lambda word, i: F.concat(arr[i], F.lit(" "), word),
        ),
    )


def position_sort_key(position_col: str) -> Column:
    """Encode (``row_id``, ``position_col``) as a numeric key to break ties by first occurrence.

    Taking the minimum of a struct is equivalent, but forces a sort-based aggregation of all tokens.
    """
    return F.col("row_id").cast("decimal(19, 0)") * 2**31 + F.col(position_col)


def parse_rating(text: Column) -> Column:
    """Parse a rating such as '4.0 out of 5 stars', '4 stars' or '4'; return null otherwise."""
    matches = [F.regexp_extract(text, pattern, 1) for pattern in RATING_PATTERNS]
    return F.coalesce(*(F.nullif(match, F.lit("")) for match in matches)).cast("double")


def parse_date(text: Column) -> Column:
    """Parse a date like '5 January 2024', 'Jan 5, 2024', '2024-01-05' or '05/01/2024' (day first).

    Returns null for other formats and invalid dates. The format is checked with a regex before
    parsing, because a failed parse throws an exception inside Spark, which is slow on dirty input.
    """
    parsed_dates = []
    for date_regex, date_format in DATE_FORMATS.items():
        pattern = rf"\A{SPACE}*+{date_regex}{SPACE}*+\z"
        normalized = F.regexp_replace(text, pattern, "$1 $2 $3")
        parsed_dates.append(
            F.when(text.rlike(pattern), F.try_to_date(normalized, date_format))
        )
    return F.coalesce(*parsed_dates)
