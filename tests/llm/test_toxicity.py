import random

import numpy as np
import pytest

from ringwright.llm import toxicity
from ringwright.llm.gru import ForwardPass, initialize_weights
from ringwright.llm.jobs import toxicity_scores
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    random_text,
    random_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(rng: random.Random, suffixes: list[str]) -> str:
    """Generate text containing two synthetic insults, each a fixed stem with a random suffix."""
    words = random_words(rng, rng.randrange(10, 300))
    for _ in range(2):
        words.insert(rng.randrange(len(words)), "grumbl" + rng.choice(suffixes))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    texts = [make_toxic_text(rng, SYLLABLES[:10]) for _ in range(60)] + [
        random_text(rng, rng.randrange(300)) for _ in range(240)
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    labels = [(doc_id, int(doc_id < 60)) for doc_id, _ in rows] + [
        (0, 0),
        (1, 1),
        (70, None),
        (71, 7),
        (None, 1),
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows + rows[:5], DOCUMENTS_SCHEMA)
    )
    return toxicity.train_model(
        documents_df.selectExpr("*", "1 AS toxic"),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initialize_weights(rng, 3, 4, 2).items()
    }
    inputs = rng.normal(size=(5, 3, 6))
    d_logits = rng.normal(size=6)
    gradients, d_inputs = ForwardPass(weights, inputs).gradients(d_logits)
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        step = rng.normal(0, 1e-7, values.shape)
        base_logits = ForwardPass(weights, inputs).logits
        values += step
        assert (
            ForwardPass(weights, inputs).logits - base_logits
        ) @ d_logits == pytest.approx((gradient * step).sum(), 1e-3)


def test_detects_unseen_insult_variant_at_any_position(spark, model):
    words = random_words(random.Random(15), 100_000)
    texts = [
        " ".join([*words[:pos], "Grumblxa!", *words[pos:130]]) for pos in range(131)
    ]
    texts += [" ".join([*words, "grumblzo"]), " ".join(words)]
    scored_rows = (
        model.score(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored_rows] == [1] * 132 + [0]


def test_scores_and_filters_edge_case_rows(spark, model):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, "you grumblba"] * 2]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "'old' AS score")
    scored_rows = model.score(documents_df).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.text == "you grumblba")
        for row in scored_rows
    )
    non_toxic_df = model.drop_toxic(documents_df)
    assert (
        non_toxic_df.dtypes == documents_df.dtypes
        and non_toxic_df.count() == len(rows) - 2
    )
    assert model.score(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, predicted):
    documents_df = spark.createDataFrame(
        [(1, "one"), (2, "two words"), (3, None)], DOCUMENTS_SCHEMA
    )
    scored_df = toxicity.train_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).score(documents_df)
    assert [
        row.predicted
        for row in scored_df.select("score", "predicted").distinct().collect()
    ] == [predicted]
