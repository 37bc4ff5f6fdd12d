"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

from reviewlens.llm import privacy
from reviewlens.operators import scaling
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, own_columns
from tests.support import rows


def passes_luhn(digits: str) -> bool:
    digit_sums = [
        sum(divmod(int(d) * (n % 2 + 1), 10)) for n, d in enumerate(reversed(digits))
    ]
    return sum(digit_sums) % 10 == 0


def reference_entity_spans(text: str | None) -> list[str]:
    """Find PII entity spans using simple backtracking regexes as a reference implementation."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                spans.append(f"{kind}:{match.start()}:{match.end()}")
    return spans


def test_entity_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [*"a.@+-_ (😀é09", "x@y.z", "1.2.3.4", "256.", "0007", "+1 (555) 010"]
    fragments.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    texts += [
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "1.2.3.99999999999999",
    ]
    input_rows = [
        (n, text, None, None) for n, text in enumerate(texts)
    ] + EDGE_CASE_ROWS
    input_rows += [
        (1005, "mail x@y.z", None, None),
        (None, "😀 10.0.0.1", None, None),
    ] * 2
    expected = [
        (doc_id, reference_entity_spans(text)) for doc_id, text, *_ in input_rows
    ]
    # Long repeats that would cause catastrophic backtracking or a regex stack overflow.
    pathological_text = "x" * 200_000 + " " + "1 " * 50_000 + "a@" + "b." * 50_000 + "c"
    input_rows.append((2000, pathological_text, None, None))
    expected.append((2000, [f"email:300001:{len(pathological_text)}"]))

    make_corpus(spark, input_rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = privacy.personal_data_report(spark, str(tmp_path)).collect()
    assert Counter(tuple(row)[:6] for row in actual) == Counter(
        (
            doc_id,
            *(
                sum(span.startswith(kind) for span in spans)
                for kind in privacy.ENTITY_PATTERNS
            ),
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        for doc_id, spans in expected
    )
    assert Counter(
        (row.doc_id, re.sub(",term:.*", "", row.spans)) for row in actual
    ) == Counter((doc_id, ",".join(spans)) for doc_id, spans in expected)


def make_filler_text(seed: int, num_words: int = 40) -> str:
    """Generate random stop words, varied by seed so filler texts are not near-duplicates."""
    return " ".join(
        random.Random(seed).choices("and of to in is it so we".split(), k=num_words)
    )


def sanitise_texts(spark, texts: list[str], clean: int, **options) -> list[str]:
    """Return ``texts`` after sanitising them in a corpus with ``clean`` extra PII-free documents."""
    clean_texts = [f"dear x from {make_filler_text(-n)}" for n in range(clean)]
    input_rows = [(n, text, None, None) for n, text in enumerate(texts + clean_texts)]
    sanitised_df = privacy.sanitise(make_corpus(spark, input_rows), **options)
    return [
        row.sanitised_text
        for row in sanitised_df.orderBy("doc_id").limit(len(texts)).collect()
    ]


def test_terms_are_removed_or_generalised_by_disclosure_risk(spark):
    # Four of the 130 documents contain the email. 'Quill' occurs only in those, so its disclosure
    # risk is 1. 'Marsh' and 'b12' occur in one more document and score 0.93. 'and' is ubiquitous.
    # 'Zorn' occurs only with the IP address, but in duplicates, which do not count as evidence.
    email_template = (
        "and Quill of Marsh b12 day{0} writes from q@example.com, {1} QUILL"
    )
    email_rows = [
        (500 + n, email_template.format(n, make_filler_text(n, 300)), None, None)
        for n in range(4)
    ]
    duplicate_rows = [
        (600 + n, "and Zorn is at 10.1.1.1", None, None) for n in range(5)
    ]
    clean_rows = [
        (n, f"and of writes from {make_filler_text(n)}", None, None) for n in range(106)
    ]
    clean_rows += [(700, "and Marsh b12", None, None), *EDGE_CASE_ROWS]
    overlapping_span_rows = [
        (800, "😀 +4111 1111 1111 1111 or 1.2.3.4@example.org!", None, None)
    ]
    input_rows = email_rows + duplicate_rows + clean_rows + overlapping_span_rows
    assert len(input_rows) == 130

    actual = rows(
        privacy.sanitise(make_corpus(spark, input_rows, "pii_spans", "sanitised_text"))
    )
    assert Counter(map(own_columns, actual)) == Counter(input_rows)
    for row in actual:
        if own_columns(row) in email_rows:
            n = row["doc_id"] - 500
            assert row["sanitised_text"] == (
                f"and [REMOVED] of [NAME] [NUMBER] day{n} writes from [EMAIL],"
                f" {make_filler_text(n, 300)} [REMOVED]"
            )
            assert [span["kind"] for span in row["pii_spans"]] == [
                "email",
                *["term"] * 4,
            ]
        elif own_columns(row) in duplicate_rows:
            assert row["sanitised_text"] == "and Zorn is at [IP]"
        elif own_columns(row) in overlapping_span_rows:
            assert row["sanitised_text"] == "😀 +[CARD] or [EMAIL]!"
        else:
            assert (row["pii_spans"], row["sanitised_text"]) == ([], row["text"])


def test_redacts_names_regardless_of_distance_from_entity(spark):
    long_texts = [
        f"dear Quill {make_filler_text(n, 900)} from q@example.com" for n in range(6)
    ]
    # A name that mostly appears inside the email address must still be redacted on its own.
    short_texts = [
        f"dear {'Marsh' * (n < 4)} {make_filler_text(n)} from marsh@example.com"
        for n in range(20)
    ]
    assert sanitise_texts(spark, long_texts + short_texts, clean=100) == [
        re.sub(r"\S+@\S+", "[EMAIL]", re.sub("Quill|Marsh", "[REMOVED]", text))
        for text in long_texts + short_texts
    ]


def test_redacts_injected_names_and_keeps_unrelated_rare_words(spark):
    texts = [
        f"{make_filler_text(n)} Town{n} {make_filler_text(-n)} rare{n} {make_filler_text(n, 3)}"
        for n in range(1_500)
    ]
    # Names that occur once are detected by context, and names that occur twice by co-occurrence.
    for n in range(60):
        texts[
            n
        ] += (
            f" regards, Given{n} Family{n} {make_filler_text(n, 2)} once{n}@example.com"
        )
    for n in range(60, 120):
        texts[n] += f" name{n // 2} {make_filler_text(n, 5)} +1 555 010 {n // 2:04}"
    # Rare words in near-duplicates or alongside a very common email must not be flagged as names.
    texts += [
        f"{make_filler_text(1, 200)} Photosynthesis chlorophyll {n} a@example.org"
        for n in range(30)
    ]
    for n in range(200, 700):
        texts[n] += f" twice{n // 2} info@example.net"

    sanitised_texts = sanitise_texts(spark, texts, clean=0)
    redacted_words = {
        word
        for before, after in zip(texts, sanitised_texts)
        for word in set(before.split()) - set(after.split())
        if re.fullmatch("[A-Za-z]+[0-9]*", word)
    }
    names = {
        word
        for text in texts
        for word in re.findall("(?:Given|Family|name)[0-9]+", text)
    }
    assert len(names) == 150 and redacted_words == names


def test_generalises_entity_to_most_specific_non_identifying_group(spark):
    texts = [f"user{n}@big.example.com" for n in range(20)] + [
        "me@own.example.com",
        "a@b.test",
    ]
    texts += [f"10.1.{n}.7" for n in range(20)] + ["+1 555 010 0000"]
    assert sanitise_texts(spark, texts, clean=100, name_groups=True) == [
        *["[EMAIL @big.example.com]"] * 20,
        "[EMAIL .com]",
        "[EMAIL]",
        *["[IP 10.1.]"] * 20,
        "[PHONE]",
    ]


def test_pruning_and_salting_match_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(scaling, "ROWS_PER_KEY", 20)
    monkeypatch.setattr(privacy, "UNRELATED_BITS", 0)
    monkeypatch.setattr(privacy, "MAX_CHANCE", 0.03)
    rng, texts = random.Random(0), []
    for num_people in [0, 0, 1, 1, 2] * 30 + [40]:
        person_ids = rng.sample(range(80), num_people)
        words = [f"p{n}@example.com" for n in person_ids] + [
            f"name{n}" for n in person_ids[1:] or person_ids
        ]
        texts.append(" ".join(words + [f"w{rng.randrange(200)}" for _ in range(3)]))
    texts.append("twins a@example.com b@example.com")
    documents = list(enumerate(texts))
    documents += documents[-3:]

    term_sets = [set(text.split()) for _, text in documents]

    def compute_disclosure_risk(entity: str, term: str) -> float:
        entity_prob = sum(entity in terms for terms in term_sets) / len(term_sets)
        pair_count = sum({entity, term} <= terms for terms in term_sets)
        term_count = sum(term in terms for terms in term_sets)
        if (
            pair_count == 1
            or ((term_count - 1) / (pair_count - 1) * entity_prob) ** (pair_count - 1)
            > 0.03
        ):
            return 0
        return math.log(pair_count / term_count / entity_prob) / -math.log(entity_prob)

    def build_expected_text(text: str) -> str:
        emails = [word for word in text.split() if "@" in word]

        def redact_word(word: str) -> str:
            if word in emails:
                return "[EMAIL]"
            max_risk = max(
                (compute_disclosure_risk(email, word) for email in emails), default=0
            )
            return (
                "[REMOVED]"
                if max_risk >= 0.95
                else "[NUMBER]" if max_risk >= 0.7 else word
            )

        return " ".join(map(redact_word, text.split()))

    corpus_df = make_corpus(spark, [(*document, None, None) for document in documents])
    actual = rows(privacy.sanitise(corpus_df, generalise_at=0.7, remove_at=0.95))
    assert Counter((row["doc_id"], row["sanitised_text"]) for row in actual) == Counter(
        (doc_id, build_expected_text(text)) for doc_id, text in documents
    )
    assert all(
        any(placeholder in row["sanitised_text"] for row in actual)
        for placeholder in ("[NUM", "[REM")
    )
