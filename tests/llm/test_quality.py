"""Tests for the conditional random field (CRF) against brute force and the classifier against held-out labels."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import build_documents_df, prose, generate_words
from tillhouse.llm import queries
from tillhouse.llm.chain_crf import fit, compute_marginals
from tillhouse.llm.jobs import read_table
from tillhouse.llm.quality import drop_low_quality, score_documents, train_model


def enumerate_label_sequences(unary_scores, coupling):
    """Return all possible label sequences for a chain and their probabilities."""
    labels = np.array(list(product((0, 1), repeat=len(unary_scores))))
    potentials = np.exp(
        labels @ unary_scores + coupling * (labels[:, 1:] == labels[:, :-1]).sum(axis=1)
    )
    return labels, potentials / potentials.sum()


def junk(count, seed):
    """Generate a spam-like line of uppercase words with exclamation marks."""
    return " ".join(f"{word.upper()}!!" for word in generate_words(count, seed))


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        doc_id: "\n".join(
            (prose if doc_id % 3 else junk)(5 + doc_id, (doc_id, n)) for n in range(3)
        )
        for doc_id in range(60)
    }
    labels = [
        *((doc_id, int(doc_id % 3 > 0)) for doc_id in texts),
        (0, 1),
        (1, 1),
        (60, 1),
        (61, None),
        (None, 0),
        (99, 0),
    ]
    docs_df = build_documents_df(spark, texts | {60: None, 61: "unlabelled"})
    return train_model(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, quality int"),
        max_documents=50,
    )


def test_forward_backward_matches_brute_force_marginals():
    lengths = np.array([3, 0, 1, 7, 2])
    unary_scores = np.random.default_rng(0).normal(0, 2, lengths.sum())
    chains = (
        enumerate_label_sequences(chain, 1.3)
        for chain in np.split(unary_scores, lengths.cumsum())
        if len(chain)
    )
    expected = np.concatenate([probs @ labels for labels, probs in chains])
    assert compute_marginals(unary_scores, lengths, 1.3) == pytest.approx(expected)


def test_fit_recovers_true_crf_parameters():
    rng = np.random.default_rng(1)
    weights = np.array([1.5, -0.7])
    features = rng.normal(size=(2000, 4, 2))
    samples = [
        rng.choice(labels, p=probs)
        for labels, probs in (
            enumerate_label_sequences(x @ weights, 0.8) for x in features
        )
    ]
    fitted_weights, coupling = fit(
        features.reshape(-1, 2), np.concatenate(samples), np.full(2000, 4), penalty=0.1
    )
    assert [*fitted_weights, coupling] == pytest.approx([*weights, 0.8], abs=0.1)


def test_score_is_fraction_of_full_text_in_good_lines(spark, model):
    good_lines = [prose(30, n) for n in range(3000)]
    bad_lines = [junk(26, n) for n in range(1000)]
    texts = {
        1: prose(40, 0),
        2: junk(40, 0),
        3: None,
        4: "",
        5: " \n\t",
        6: "\n".join([*good_lines, "", *bad_lines]),
    }
    actual = (
        score_documents(build_documents_df(spark, texts, odd=False), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        [1, 0, 0, 0, 0, 0.75], abs=0.03
    )
    assert [row.bad_lines for row in actual] == [
        [],
        [0],
        [],
        [],
        [],
        list(range(3001, 4001)),
    ]


def test_each_row_is_filtered_on_its_own_text(spark, model):
    docs_df = build_documents_df(spark, {1: prose(40, 0), 2: junk(40, 0)})
    expected = [row for row in docs_df.collect() if row.text == prose(40, 0)]
    assert sorted(drop_low_quality(docs_df, model).collect(), key=str) == sorted(
        expected, key=str
    )
    assert len(expected) == 3


def test_long_documents_do_not_dominate_training_sample(spark):
    texts = {doc_id: "\n".join([prose(20, doc_id)] * 3000) for doc_id in range(5)}
    texts |= {doc_id: junk(20, doc_id) for doc_id in range(5, 15)}
    docs_df = build_documents_df(spark, texts, odd=False)
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id < 5) AS quality")
    filtered_df = drop_low_quality(
        docs_df, train_model(docs_df, labels_df, max_lines=2600)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(5))


def test_model_trained_without_labels_returns_neutral_score(spark):
    docs_df = build_documents_df(spark, {1: "some words\nmore"}, odd=False)
    untrained_model = train_model(
        docs_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert score_documents(docs_df, untrained_model).first().score == 0.5


def test_held_out_labels_are_predicted_without_leakage(spark, test_data, tmp_path):
    data_dir = str(test_data / "sf0.01")
    labels = dict(
        read_table(spark, data_dir, "labels").select("doc_id", "quality").collect()
    )
    scores = sorted(queries.quality_scores(spark, data_dir).collect())
    held_out = {row.doc_id for row in scores if row.held_out}
    assert held_out == {
        row.doc_id for row in scores if zlib.crc32(b"%d" % row.doc_id) % 4 == 2
    }
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in scores
                if row.doc_id in held_out & {*labels}
            ]
        )
        > 0.97
    )

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scores
