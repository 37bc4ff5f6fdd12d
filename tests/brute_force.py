"""Reference implementations of the text rules and models, used to verify the distributed ones."""

import math
from collections import Counter

import numpy as np
import regex


def reference_clean_text(text: str) -> str:
    text = regex.sub(r"<[^\n]*?>", "", text)
    text = regex.sub(r"(http|www[^\n])\P{White_Space}+", "", text)
    text = regex.sub(r"[^a-zA-Z0-9.,!?\p{White_Space}]", "", text)
    return " ".join(text.split()).lower()


def reference_split_sentences(cleaned_text: str) -> list[str]:
    sentences, current = [], ""
    for char in cleaned_text:
        ends_with_period = (
            current.endswith(".") and len(current) > 1 and not current.endswith("..")
        )
        if char == " " and (ends_with_period or current.endswith(("!", "?"))):
            sentences.append(current)
            current = ""
        else:
            current += char
    return [*sentences, current] if current else sentences


def reference_tokenize(sentence: str) -> list[str]:
    body, padded = sentence.rstrip("."), ""
    for i, char in enumerate(body):
        is_punct_token = (
            char in "!?" or char == "," and not body[i + 1 : i + 2].isdigit()
        )
        padded += f" {char} " if is_punct_token else char
    return f"{padded} {sentence[len(body):]}".split()


def content_words(text: str, stop_words: set[str]) -> list[str]:
    return [
        word for word in regex.findall("[a-z0-9]{2,}", text) if word not in stop_words
    ]


def l2_normalize(vector: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(vector)
    return vector / norm if norm else vector


def tf_idf(documents: list[Counter], terms: list[str]) -> np.ndarray:
    doc_freq = Counter(term for document in documents for term in document)
    idf = np.array(
        [math.log((1 + len(documents)) / (1 + doc_freq[term])) + 1 for term in terms]
    )
    return np.array(
        [l2_normalize(idf * [counts[term] for term in terms]) for counts in documents]
    )


def build_tfidf_matrix(texts: list[str], stop_words: set[str], vocab_size: int):
    """Return the topic model vocabulary and the TF-IDF matrix of ``texts``."""
    documents = []
    for text in texts:
        words = content_words(text, stop_words)
        documents.append(
            Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])
        )
    term_freq, doc_freq = Counter(), Counter()
    for document in documents:
        term_freq.update(document)
        doc_freq.update(document.keys())
    eligible = [term for term in term_freq if 2 <= doc_freq[term] <= 0.8 * len(texts)]
    terms = sorted(
        sorted(eligible, key=lambda term: (-term_freq[term], term))[:vocab_size]
    )
    return terms, tf_idf(documents, terms) if terms else None


def reference_lsa(texts: list[str], stop_words: set[str]):
    """Return the vocabulary, TF-IDF matrix, singular values and sign-normalized topic vectors."""
    terms, matrix = build_tfidf_matrix(texts, stop_words, 1000)
    if not terms:
        return terms, None, [], []
    _, singular_values, vectors = np.linalg.svd(matrix, full_matrices=False)
    k = min(5, max(3, len(texts) // 15), (singular_values > 1e-6).sum())
    signs = [
        np.sign(vector[np.abs(vector).round(9).argmax()]) for vector in vectors[:k]
    ]
    return terms, matrix, singular_values, vectors[:k] * np.array(signs)[:, None]


def top_k_keys(scores: dict, k: int) -> list:
    """Return the top ``k`` keys by score rounded to nine decimals, breaking ties by lowest key."""
    return sorted(scores, key=lambda key: (-round(float(scores[key]), 9), key))[:k]


def textrank(sentences: list[str], stop_words: set[str]) -> list[float]:
    n = len(sentences)
    documents = [Counter(content_words(sentence, stop_words)) for sentence in sentences]
    weights = tf_idf(documents, sorted(set().union(*documents)))
    transitions = [
        row / row.sum() if row.any() else np.full(n, 1 / n)
        for row in weights @ weights.T
    ]
    scores = np.full(n, 1 / n)
    for _ in range(100):
        prev_scores = scores
        scores = 0.85 * scores @ np.array(transitions) + 0.15 / n
        if np.abs(scores - prev_scores).sum() < n * 1e-6:
            break
    return scores.tolist()


def summary(sentences: list[str], scores: list[float], k: int) -> str:
    if len(sentences) <= k:
        return " ".join(sentences)
    remaining = dict(enumerate(scores))
    for _ in range(k):
        max_score = max(remaining.values())
        del remaining[
            next(i for i, score in remaining.items() if score >= max_score - 1e-9)
        ]
    return " ".join(
        sentence for i, sentence in enumerate(sentences) if i not in remaining
    )
