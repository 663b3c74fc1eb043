"""Tests for training and full-text scoring of the toxicity RNN and boosted-tree quality model."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from coinstrata.llm import queries, toxicity
from coinstrata.llm.boosting import Booster
from coinstrata.llm.quality import fit_quality, score_quality, compute_text_features
from coinstrata.llm.recurrent import ForwardPass, init_weights
from coinstrata.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    generate_toxic_text,
    with_conflicting_columns,
)

CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def rude_model():
    rng = random.Random(5)
    texts = [
        generate_toxic_text(rng, 100) if n % 4 == 0 else generate_text(rng, 100)
        for n in range(400)
    ]
    return toxicity.train(pa.array(texts), (np.arange(400) % 4 == 0).astype(int))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, training=True
    ).gradients(logit_grads)

    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        baseline = ForwardPass(weights, inputs, mask).logits @ logit_grads
        step = 1e-7 * rng.normal(size=values.shape)
        values += step
        delta = ForwardPass(weights, inputs, mask).logits @ logit_grads - baseline
        assert delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_detects_unseen_inflections_anywhere_in_long_text():
    rng = random.Random(1)
    texts = [
        generate_toxic_text(rng, 100) if n % 4 == 0 else generate_text(rng, 100)
        for n in range(400)
    ]
    model = toxicity.train(pa.array(texts), (np.arange(400) % 4 == 0).astype(int))

    clean_words = generate_text(rng, 20_001).split()
    positions = [0, 47, 63, 10_000, len(clean_words)]
    toxic_texts = [
        " ".join([*clean_words[:pos], "ZARGUPOX, zargupyx!", *clean_words[pos:]])
        for pos in positions
    ]
    scores = model.scores(pa.array([" ".join(clean_words), "", "...", *toxic_texts]))
    assert scores[0] < 0.5 and scores[1] == scores[2] == 0 and scores[3:].min() > 0.5


@pytest.mark.parametrize(
    "joint", ["\u00a0", "\u2014", "\u3000", "\u3002", "\u200b", "\U00010100"]
)
def test_unicode_spaces_and_punctuation_delimit_words(rude_model, joint):
    text = generate_toxic_text(random.Random(6), 200)
    baseline_score, unicode_score = rude_model.scores(
        pa.array([text, text.replace(" ", joint)])
    )
    assert unicode_score == pytest.approx(baseline_score) and unicode_score > 0.5


def test_detects_toxic_terms_anywhere_in_text_without_spaces(rude_model):
    clean_text = generate_text(random.Random(7), 2_000).replace(" ", "")
    # The toxic term is synthetic.
    toxic_texts = [
        f"{clean_text[:pos]}zargupoxzargupyx{clean_text[pos:]}"
        for pos in range(5_000, 5_040)
    ]
    scores = rude_model.scores(pa.array([clean_text, *toxic_texts]))
    assert scores[0] < 0.5 < scores[1:].min()


def test_learns_toxic_term_in_unsegmented_script():
    rng = random.Random(8)

    # Random CJK characters mixed with a synthetic toxic term.
    def generate_cjk_text(num_toxic_terms):
        tokens = [chr(0x4E00 + rng.randrange(500)) for _ in range(200)] + [
            "鑫淼"
        ] * num_toxic_terms
        return "".join(rng.sample(tokens, len(tokens)))

    labels = (np.arange(400) % 4 == 0).astype(int)
    model = toxicity.train(
        pa.array([generate_cjk_text(3 * label) for label in labels]), labels
    )
    scores = model.scores(
        pa.array([generate_cjk_text(3 * label) for label in labels[:40]])
    )
    assert (scores > 0.5).tolist() == labels[:40].tolist()


def test_learns_rare_stem_from_inflections_in_three_texts():
    rng = random.Random(4)
    texts = [
        generate_toxic_text(rng, 100) if n % 10 == 0 else generate_text(rng, 100)
        for n in range(300)
    ]
    # Add a second synthetic toxic term.
    for suffixes in ("abc", "def", "ghi"):
        texts.append(
            " ".join(f"{generate_text(rng, 30)} quovlix{suffix}" for suffix in suffixes)
        )
    model = toxicity.train(
        pa.array(texts), np.append(np.arange(300) % 10 == 0, [1, 1, 1])
    )

    clean_text = generate_text(rng, 200)
    scores = model.scores(pa.array([clean_text, f"{clean_text} quovlixo quovlixu"]))
    assert scores[0] < 0.5 < scores[1]


def test_toxicity_training_sample_respects_size_limits(spark):
    docs_df = make_documents_df(
        spark, [(n, "x" * (100 if n % 2 else 10)) for n in range(100)]
    )
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(200)])
    sample = toxicity.sample_training_data(docs_df, labels_df, 5, 300).collect()
    assert sorted(row.label for row in sample) == [0] * 5 + [1] * 3


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(2).normal(size=(6_000, 5))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 3] > -0.2)).astype(int)
    model = Booster().fit(features[:4_000], labels[:4_000])
    assert (
        (model.probabilities(features[4_000:]) >= 0.5) == labels[4_000:]
    ).mean() > 0.98


def test_text_features_are_computed_per_document():
    features = compute_text_features(pa.array(["go go go.\nGO 1!", "", "1!"]))
    assert {
        name: features[name].tolist() for name in ("words", "lines", "stutter_share")
    } == {
        "words": [5, 0, 1],
        "lines": [2, 0, 1],
        "stutter_share": [0.2, 0, 0],
    }
    assert features["commonest_word_share"].tolist() == [0.4, 0, 1]
    assert features["stopped_line_share"].tolist() == [0.5, 0, 0]
    assert not any(values[1] for values in features.values())


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_handles_edge_case_rows_and_invalid_labels(spark, fit, score):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twin"), (None, "twin")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (4, generate_text(random.Random(3), 300_000))])
    )
    invalid_labels = [(5, None), (7, 9), (None, 1), (99, 1)]
    labels_df = make_labels_df(spark, [(0, 0), (4, 1), (4, 0), (6, 0), *invalid_labels])
    scored = score(docs_df, fit(docs_df, labels_df)).collect()

    assert len(scored) == len(rows) + 1 and {row.label for row in scored} == {"extra"}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert scored[0].score == scored[1].score
    assert scored[-3].score == pytest.approx(scored[-2].score)


@pytest.mark.parametrize(
    ("fit", "score", "unlearned"), [(*CLASSIFIERS[0], 0), (*CLASSIFIERS[1], 1)]
)
def test_model_fitted_without_labels_rejects_no_documents(spark, fit, score, unlearned):
    model = fit(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score(make_documents_df(spark, []), model).collect() == []
    assert (
        score(make_documents_df(spark, [(1, "some words")]), model).first().predicted
        == unlearned
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifies_held_out_documents_of_both_classes(spark, sample_dir, query, label):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    held_out_df = query(spark, data_dir).filter("held_out")
    assert held_out_df.join(
        queries.read_training_labels(spark, data_dir, label), "doc_id"
    ).isEmpty()

    labeled_df = held_out_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    positive_rate_by_label = dict(labeled_df.groupBy(label).avg("predicted").collect())
    assert positive_rate_by_label[0] < 0.03 and positive_rate_by_label[1] > 0.9
