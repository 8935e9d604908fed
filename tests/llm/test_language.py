"""Test the GRU's gradients against finite differences, and its language predictions on held-out text."""

import numpy as np
import pytest

from faultline.llm.gru import PADDING, BidirectionalGRU
from faultline.llm.language import (
    TrainingConfig,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, SYLLABLES, documents, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"
FAST_TRAINING_CONFIG = TrainingConfig(steps=80, per_language=20)


def texts(first_seed: int, num_words: int) -> list[tuple]:
    return [
        (seed, generate_text(seed, num_words, lang), lang)
        for seed in range(first_seed, first_seed + 30)
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "west"), (1, "12345", "west"), (2, "no label", None)]
    return train_language_model(
        documents(spark, texts(0, 100) + invalid_rows, LABELLED_SCHEMA),
        FAST_TRAINING_CONFIG,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = BidirectionalGRU(
        *(weights.astype(float) for weights in BidirectionalGRU.random(5, 3, rng))
    )
    windows = rng.integers(0, 6, (4, 9))
    labels = np.array([0, 1, 2, 1])
    windows[2, 4:] = PADDING

    def compute_loss(gru: BidirectionalGRU) -> float:
        return -np.log(gru.label(windows)[labels, :, np.arange(4)])[
            windows != PADDING
        ].mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + sign * step})
            for sign in (1, -1)
        )
        assert (
            compute_loss(network_plus) - compute_loss(network_minus)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_predictions_ignore_padding_and_use_bidirectional_context():
    network = BidirectionalGRU.random(5, 3, np.random.default_rng(2))
    baseline = network.label(np.array([[1, 2, 3]]))
    assert np.allclose(
        network.label(np.array([[1, 2, 3, PADDING, PADDING]]))[:, :3],
        baseline,
        atol=1e-6,
    )
    for modified_window in ([9, 2, 3], [1, 2, 9]):
        assert not np.allclose(
            network.label(np.array([modified_window]))[:, 1], baseline[:, 1]
        )


def test_held_out_accuracy(spark, model):
    assert model.languages == tuple(sorted(SYLLABLES))
    predictions_df = identify_language(
        documents(spark, texts(100, 6), LABELLED_SCHEMA), model
    )
    assert predictions_df.filter(
        "lang_pred != lang or score < 0.8 or score > 1"
    ).isEmpty()


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    mixed_text = (
        f"{generate_text(1, 30_000, 'north')} {generate_text(2, 90_000, 'south')}"
    )
    [(language, score)] = rows(
        identify_language(documents(spark, [(1, mixed_text)]), model).select(
            "lang_pred", "score"
        )
    )
    assert language == "south"
    assert 0.6 < score < 0.8


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained_model = train_language_model(
        documents(spark, texts(0, 100)[::-1], LABELLED_SCHEMA).coalesce(1),
        FAST_TRAINING_CONFIG,
    )
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_handles_edge_case_rows(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (20, "12 + 3 😀")])
    undetermined_df = (
        identify_language(docs_df, model)
        .filter("lang_pred = 'und'")
        .select("doc_id", "score")
    )
    assert rows(undetermined_df) == [(None, 0), (1, 0), (2, 0), (3, 0), (20, 0)]
    assert identify_language(documents(spark, []), model).isEmpty()


def test_trains_with_zero_or_one_language(spark):
    for training_rows, expected in [
        ([], ("und", 0)),
        ([(1, "a", "only")], ("only", 1)),
    ]:
        trivial_model = train_language_model(
            documents(spark, training_rows, LABELLED_SCHEMA)
        )
        assert rows(
            identify_language(documents(spark, [(1, "text")]), trivial_model).select(
                "lang_pred", "score"
            )
        ) == [expected]


def test_filter_drops_low_confidence_rows_and_preserves_others(spark, model):
    mixed_text = " ".join(
        generate_text(3, 400, lang).encode()[:1_500].decode(errors="ignore")
        for lang in SYLLABLES
    )
    docs_df = documents(
        spark, [(1, generate_text(1, 30)), (2, None), (3, "1 2 3"), (4, mixed_text)]
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(filtered_df.select("doc_id", "score.extra")) == [(1, 1)]
