"""Word-level language identification for code-switched text.

A linear-chain conditional random field (CRF) scores each word by its affixes, character n-grams
and membership in each language's lexicon, and learns transition weights between languages. It is
trained on a bounded sample collected to the driver, then applied to every word on the executors.
"""

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import evaluate_once
from reviewlens.sources.storage import InputError

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Features are hashed into this many bits. The model takes 1 MiB per language, and is broadcast.
FEATURE_BITS = 18
MAX_LANGUAGES = 200
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
LEXICON_WORDS = 100

# Training chains concatenate word runs from different documents to simulate code-switching.
WORDS_PER_RUN = 16
RUNS_PER_CHAIN = 3
CHAINS_PER_BATCH = 64
EPOCHS = 4
LEARNING_RATE = 0.1

# Bytes of text that a task labels at a time.
BYTES_PER_SLICE = 2_000_000
# Word forms featurized at a time; their features take about 100 bytes of memory per letter.
FORMS_PER_SLICE = 4_096

PREDICTION_SCHEMA = (
    "struct<lang_pred string, score double,"
    " lang_spans array<struct<first_word int, words int, lang string>>>"
)


@dataclass
class LanguageModel:
    """CRF parameters. The feature and transition weight matrices have one column per language."""

    languages: list[str]
    lexicons: list[list[str]]
    weights: np.ndarray
    transitions: np.ndarray


def word_forms(tokens: pa.Array) -> pa.Array:
    """Normalize each token to its lowercase letters and marks, or '' if it has no letters."""
    forms = pc.utf8_lower(pc.replace_substring_regex(tokens, r"[^\p{L}\p{M}]+", ""))
    return pc.if_else(pc.match_substring_regex(tokens, LETTER), forms, "")


def extract_word_features(
    forms: pa.Array, lexicons: list[list[str]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of word forms as parallel arrays of word and feature indices."""
    words = forms.to_pylist()
    codepoints = np.frombuffer(f"<{'><'.join(words)}>".encode("utf-32-le"), "<u4")
    is_word_start = codepoints == ord("<")
    is_word_end = codepoints == ord(">")
    char_to_word = is_word_start.cumsum() - 1
    word_indices = [np.arange(len(words))]
    hashes = [np.fromiter((zlib.crc32(word.encode()) for word in words), np.uint32)]

    ngram_hashes = np.zeros(len(codepoints), np.uint32)
    for width in range(1, min(MAX_AFFIX_LENGTH + 1, len(codepoints)) + 1):
        count = len(codepoints) - width + 1
        ngram_hashes = (ngram_hashes[:count] ^ codepoints[width - 1 :]) * np.uint32(
            0x9E3779B1
        )
        is_valid = char_to_word[:count] == char_to_word[width - 1 :]
        if width > MAX_NGRAM_LENGTH:
            is_valid &= is_word_start[:count] | is_word_end[width - 1 :]
        word_indices.append(char_to_word[:count][is_valid])
        hashes.append(ngram_hashes[is_valid])
    features = [hashed >> (32 - FEATURE_BITS) for hashed in hashes]

    for lang_index, lexicon in enumerate(lexicons):
        match_indices = np.flatnonzero(pc.is_in(forms, pa.array(lexicon, forms.type)))
        word_indices.append(match_indices)
        features.append(
            np.full(len(match_indices), 2**FEATURE_BITS + lang_index, np.uint32)
        )
    return np.concatenate(word_indices), np.concatenate(features)


def compute_word_potentials(
    weights: np.ndarray,
    word_indices: np.ndarray,
    features: np.ndarray,
    is_word: np.ndarray,
) -> np.ndarray:
    """Return each form's per-language potentials, scaled to a max of 1. Non-words get all ones."""
    scores = np.stack(
        [np.bincount(word_indices, w.take(features), len(is_word)) for w in weights.T]
    )
    scores = (scores - scores.max(axis=0)) * is_word
    return np.ascontiguousarray(np.exp(np.maximum(scores, -30)).T, np.float32)


def compute_potentials_batched(
    model: LanguageModel, forms: pa.Array, is_word: np.ndarray
) -> np.ndarray:
    """Apply ``compute_word_potentials`` to the forms in batches to bound memory use."""
    potentials = np.empty((len(forms), len(model.languages)), np.float32)
    for start in range(0, len(forms), FORMS_PER_SLICE):
        batch = slice(start, start + FORMS_PER_SLICE)
        features = extract_word_features(forms[batch], model.lexicons)
        potentials[batch] = compute_word_potentials(
            model.weights, *features, is_word[batch]
        )
    return potentials


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal probability per language, and the expected transition counts.

    ``potentials`` holds concatenated chains of the given ``lengths``. They are packed in
    time-major order, longest chain first, so that each step is vectorized across all chains.
    """
    transition_potentials = np.exp(transitions - transitions.max()).astype(np.float32)
    ones = np.ones((len(transition_potentials), 1), np.float32)
    step_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    offsets = step_sizes.cumsum() - step_sizes
    chain_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = np.arange(len(potentials)) - np.repeat(
        lengths.cumsum() - lengths, lengths
    )
    packed_indices = offsets[positions] + np.repeat(chain_ranks, lengths)
    steps = [
        (slice(prev, prev + count), slice(curr, curr + count))
        for prev, curr, count in zip(
            offsets.tolist(), offsets[1:].tolist(), step_sizes[1:].tolist()
        )
    ]

    emissions = np.empty_like(potentials)
    emissions[packed_indices] = potentials
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for prev, curr in steps:
        unnormalized = forward[prev] @ transition_potentials * emissions[curr]
        forward[curr] = unnormalized / (unnormalized @ ones)
    transition_sums = np.zeros_like(transition_potentials)
    for prev, curr in reversed(steps):
        weighted_backward = emissions[curr] * backward[curr]
        unnormalized = weighted_backward @ transition_potentials.T
        scale = (forward[prev] * unnormalized) @ ones
        backward[prev] = unnormalized / scale
        transition_sums += forward[prev].T @ (weighted_backward / scale)
    marginals = (forward * backward).take(packed_indices, axis=0)
    return marginals / (marginals @ ones), transition_sums * transition_potentials


def train_language_model(
    labelled_df: DataFrame,
    max_documents: int = 1_000,
    runs_per_document: int = 6,
    seed: int = 42,
) -> LanguageModel:
    """Train the CRF on documents labelled with ``lang``; rows with a null ``lang`` are ignored.

    Samples at most ``max_documents`` documents, stratified by language, and at most
    ``runs_per_document`` runs of 16 words from anywhere in each document's text.
    If there are no labelled words, the returned model has no languages.
    """
    labelled_df = labelled_df.filter(F.col("lang").isNotNull()).select(
        "lang", "text", F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    )
    lang_counts = labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise InputError(
            f"The language model can learn at most {MAX_LANGUAGES} languages."
        )
    count_map = F.create_map(
        *(F.lit(value) for pair in lang_counts or [("", 0)] for value in pair)
    )
    # A uniform draw times the language's row count is the document's expected rank in its language.
    sampled_keys_df = (
        labelled_df.orderBy(
            F.pmod("draw", F.lit(2**32)) / 2**32 * count_map[F.col("lang")],
            "draw",
            "lang",
        )
        .select("lang", "draw")
        .limit(max_documents)
    )

    def sample_runs(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(WORDS_PER_RUN)
        )
        shuffled = F.sort_array(
            F.transform(starts, lambda n: F.struct(F.xxhash64("draw", n), n))
        )
        sampled = F.slice(
            shuffled.cast("array<struct<draw long, start int>>"), 1, runs_per_document
        )
        return F.transform(
            sampled, lambda run: F.slice(words, run["start"], WORDS_PER_RUN)
        )

    document_runs = evaluate_once(F.split("text", r"(?U)\s+"), sample_runs)
    runs = (
        labelled_df.join(F.broadcast(sampled_keys_df), ["lang", "draw"], "left_semi")
        .select("lang", F.explode(document_runs).alias("run"))
        .filter(F.array_join("run", " ").rlike(LETTER))
        .orderBy(F.xxhash64(F.lit(seed), "run"), "lang")
        .limit(max_documents * runs_per_document)
        .toArrow()
    )

    languages = sorted(set(runs["lang"].to_pylist()))
    tokens = runs["run"].combine_chunks()
    run_lengths = pc.list_value_length(tokens).to_numpy()
    forms = word_forms(tokens.flatten())
    run_labels = pc.index_in(runs["lang"], pa.array(languages, pa.string())).to_numpy()
    labels = np.repeat(run_labels, run_lengths)
    frequencies = defaultdict(Counter)
    for label, form in zip(labels.tolist(), forms.to_pylist()):
        frequencies[label][form] += bool(form)
    lexicons = [
        [form for form, _ in (+frequencies[label]).most_common(LEXICON_WORDS)]
        for label in range(len(languages))
    ]

    batches = []
    run_starts = np.append(0, run_lengths.cumsum())
    for first_run in range(0, len(run_lengths), RUNS_PER_CHAIN * CHAINS_PER_BATCH):
        bounds = run_starts[
            first_run : first_run + RUNS_PER_CHAIN * CHAINS_PER_BATCH + 1
        ]
        batch_forms = forms[bounds[0] : bounds[-1]]
        word_indices, features = extract_word_features(batch_forms, lexicons)
        active_ids, features = np.unique(features, return_inverse=True)
        is_word = np.asarray(pc.not_equal(batch_forms, ""))
        lengths = np.diff(np.append(bounds[:-1:RUNS_PER_CHAIN], bounds[-1]))
        targets = np.eye(len(languages))[labels[bounds[0] : bounds[-1]]]
        successor_indices = np.delete(
            np.arange(len(batch_forms)), lengths.cumsum() - lengths
        )
        observed_counts = targets[successor_indices - 1].T @ targets[successor_indices]
        batches.append(
            (
                word_indices,
                features,
                active_ids,
                is_word,
                lengths,
                targets,
                observed_counts,
            )
        )

    # Adagrad on the log-likelihood, whose gradient is observed counts minus expected counts.
    weights = np.zeros((2**FEATURE_BITS + len(languages), len(languages)), np.float32)
    transitions = np.eye(len(languages)) * np.log(WORDS_PER_RUN)
    weight_grad_sq = np.ones_like(weights)
    transition_grad_sq = np.ones_like(transitions)
    for (
        word_indices,
        features,
        active_ids,
        is_word,
        lengths,
        targets,
        observed_counts,
    ) in (
        batches * EPOCHS
    ):
        potentials = compute_word_potentials(
            weights[active_ids], word_indices, features, is_word
        )
        marginals, expected_counts = forward_backward(potentials, lengths, transitions)
        errors = (targets - marginals) * is_word[:, None]
        gradient = np.stack(
            [np.bincount(features, err[word_indices]) for err in errors.T], axis=1
        )
        weight_grad_sq[active_ids] += gradient**2
        weights[active_ids] += (
            LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[active_ids])
        )
        transition_grad_sq += (observed_counts - expected_counts) ** 2
        transitions += (
            LEARNING_RATE
            * (observed_counts - expected_counts)
            / np.sqrt(transition_grad_sq)
        )
    return LanguageModel(languages, lexicons, np.asfortranarray(weights), transitions)


def predict_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    """Predict the language, score and language spans of each text. Texts must not be null."""
    tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    lengths = pc.list_value_length(tokens).to_numpy()
    starts = lengths.cumsum() - lengths
    encoded = tokens.flatten().dictionary_encode()
    forms = word_forms(encoded.dictionary).dictionary_encode()
    token_to_form = forms.indices.to_numpy()[encoded.indices.to_numpy()]
    is_word = np.asarray(pc.not_equal(forms.dictionary, ""))

    potentials = compute_potentials_batched(model, forms.dictionary, is_word).take(
        token_to_form, axis=0
    )
    marginals, _ = forward_backward(potentials, lengths, model.transitions)
    lang_totals = np.add.reduceat(
        marginals * is_word[token_to_form, None], starts, dtype=np.float64
    )
    has_words = lang_totals.any(axis=1)
    lang_codes = pa.array([*model.languages, UNDETERMINED])

    labels = np.where(
        np.repeat(has_words, lengths), marginals.argmax(axis=1), len(lang_codes) - 1
    )
    is_span_start = np.diff(labels, prepend=-1) != 0
    is_span_start[starts] = True
    span_starts = np.flatnonzero(is_span_start)
    span_offsets = np.append(
        np.searchsorted(span_starts, starts), len(span_starts)
    ).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [
            pa.array(
                span_starts - np.repeat(starts, np.diff(span_offsets)), pa.int32()
            ),
            pa.array(np.diff(span_starts, append=len(labels)), pa.int32()),
            lang_codes.take(labels[span_starts]),
        ],
        ["first_word", "words", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            lang_codes.take(
                np.where(has_words, lang_totals.argmax(axis=1), len(lang_codes) - 1)
            ),
            lang_totals.max(axis=1) / np.where(has_words, lang_totals.sum(axis=1), 1),
            pa.ListArray.from_arrays(span_offsets, spans, mask=pa.array(~has_words)),
        ],
        ["lang_pred", "score", "lang_spans"],
    )


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns, predicted from ``text`` alone.

    ``lang_pred`` is the language with the largest expected share of the words, with ties broken
    alphabetically, and ``score`` is that share. ``lang_spans`` lists the spans of consecutive
    whitespace-separated words with the same most probable language. No shuffle is required.

    Texts that are null or have no letters get ``und``, score 0 and null spans, as do all texts if
    the model has no languages. Duplicate rows are preserved, long texts are not truncated, and
    empty input gives an empty result. Existing columns with the three output names are replaced;
    all others are kept.
    """
    # Broadcast only the fields; unpickling the class would require the library on the executors.
    model_broadcast = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**model_broadcast.value)
        for texts in batches:
            # Batch texts of similar length together, since the longest determines the step count.
            sizes = pc.binary_length(texts).fill_null(0).to_numpy()
            order = np.argsort(sizes)
            split_points = (
                np.flatnonzero(np.diff(sizes[order].cumsum() // BYTES_PER_SLICE)) + 1
            )
            predictions = []
            for indices in np.split(order, split_points):
                predictions.append(
                    predict_batch(local_model, texts.take(indices).fill_null(""))
                )
                # Arrow's memory pool retains freed memory, making it unavailable to NumPy.
                pa.default_memory_pool().release_unused()
            yield pa.concat_arrays(predictions).take(np.argsort(order))

    if model.languages:
        # Marking the UDF nondeterministic prevents filter pushdown from evaluating it twice.
        prediction = predict.asNondeterministic()("text")
    else:
        prediction = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
            PREDICTION_SCHEMA
        )
    return (
        documents.drop("lang_pred", "score", "lang_spans")
        .select(F.struct("*").alias("row"), prediction.alias("prediction"))
        .select("row.*", "prediction.*")
    )


def filter_by_language_score(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Drop documents whose top language scores below ``min_score``, preserving all columns.

    The model is trained on the input's ``lang`` column. Texts without letters are always dropped.
    If no document has a ``lang``, no model can be trained and all other rows are kept.
    """
    model = train_language_model(documents)
    if not model.languages:
        return documents.filter(F.col("text").rlike(LETTER))
    return (
        predict_languages(documents.select(F.struct("*").alias("row"), "text"), model)
        .filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score))
        .select("row.*")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` third from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_language_model(documents.filter(~is_held_out))
    return predict_languages(documents.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.coalesce(F.size("lang_spans"), F.lit(0)).alias("n_spans"),
    )
