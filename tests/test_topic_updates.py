"""Tests for the large-vocabulary topic decomposition and incremental online LDA updates."""

import shutil

import numpy as np
import pytest

from reviewlens.operators import topics, wide_topics
from reviewlens.operators.online_topics import OnlineLda
from reviewlens.operators.wide_topics import WideTopicModel
from reviewlens.sources import storage
from tests.support import create_local_df, rows


def make_documents(spark, term_lists: list[list[str]]):
    records = [(row_id, "P", terms) for row_id, terms in enumerate(term_lists)]
    return create_local_df(
        spark, records, "row_id long, product_code string, terms array<string>"
    )


def test_eigensolver_converges_on_100k_terms_with_flat_spectrum():
    spectrum = np.r_[3, 3, 1 / np.arange(1, 99_999) ** 0.3]
    eigenvalues, eigenvectors, num_passes = wide_topics.compute_top_eigenvectors(
        lambda block: block * spectrum, len(spectrum), 20, tolerance=1e-3
    )
    assert eigenvalues == pytest.approx(spectrum[:20], rel=1e-4) and num_passes < 30
    assert eigenvectors @ eigenvectors.T == pytest.approx(np.eye(20), abs=1e-9)


@pytest.mark.parametrize(
    "groups, expected", [([], 0), ([["a", "b"], ["c", "d", "e"]], 2)]
)
def test_topic_count_is_capped_at_matrix_rank(spark, tmp_path, groups, expected):
    storage.ensure_checkpoint_dir(spark)
    model = WideTopicModel.fit(
        make_documents(spark, groups * 3 + [[]]), k=20, max_terms=5_000
    )
    model.save(spark, str(tmp_path))
    loaded_model = WideTopicModel.load(spark, str(tmp_path))
    assert loaded_model.singular_values == pytest.approx([3**0.5] * expected)


def test_online_update_approaches_refit_perplexity_on_held_out_data(spark):
    storage.ensure_checkpoint_dir(spark)
    rng = np.random.default_rng(0)
    initial_topics = rng.dirichlet([0.05] * 200, 5)
    drifted_topics = (initial_topics + rng.dirichlet([0.05] * 200, 5)) / 2

    def sample_documents(topic_term_probs: np.ndarray, count: int):
        samples = (rng.choice(200, 30, p=topic_term_probs[n % 5]) for n in range(count))
        return make_documents(
            spark, [[f"t{term}" for term in sample] for sample in samples]
        )

    all_terms_df = make_documents(spark, [[f"t{term}" for term in range(200)]] * 2)
    old_df = sample_documents(initial_topics, 500).union(all_terms_df)
    new_df = sample_documents(drifted_topics, 500)
    held_out_df = sample_documents(drifted_topics, 200)
    initial_model = OnlineLda.fit(old_df.checkpoint())
    updated_model = initial_model.absorb(
        topics.number_terms(new_df, initial_model.terms)
    )
    refit_model = OnlineLda.fit(old_df.union(new_df).checkpoint())
    encoded_df = topics.number_terms(held_out_df, initial_model.terms)
    initial_perplexity, updated_perplexity, refit_perplexity = (
        model.perplexity(encoded_df)
        for model in (initial_model, updated_model, refit_model)
    )
    assert (
        updated_perplexity < 0.6 * initial_perplexity
        and updated_perplexity < 1.1 * refit_perplexity
    )
