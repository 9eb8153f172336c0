"""Held-out accuracy tests for the toxicity, quality and language classifiers. Insults, junk and languages are synthetic."""

import random
import zlib

import numpy as np
import pytest

from tallystar.llm import queries
from tallystar.llm.label_model import fit_label_model
from tallystar.llm.language_id import (
    LanguageModel,
    LanguageIdConfig,
    build_code_matrix,
    fit_language_model,
    identify_languages,
)
from tallystar.llm.quality_classifier import (
    FourierFeatures,
    KernelRidgeConfig,
    fit_quality_model,
    isotonic_regression,
    score_quality,
)
from tallystar.llm.term_models import hash_vocabulary
from tallystar.llm.toxicity import (
    WeakSupervisionConfig,
    fit_toxicity_model,
    score_toxicity,
)
from tallystar.operators.frames import create_local_df
from tests.duck import fetch
from tests.llm.made_up import (
    documents,
    labels,
    edge_case_rows,
    prose,
    vocabulary,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    "query, truth, folds, fold, least_accuracy",
    [
        (queries.toxicity_scores, "SELECT doc_id, toxic FROM labels", 4, 2, 0.93),
        (queries.quality_scores, "SELECT doc_id, quality FROM labels", 5, 0, 0.95),
        (queries.document_languages, "SELECT doc_id, lang FROM documents", 5, 0, 0.98),
    ],
)
def test_held_out_accuracy_on_sample(
    spark, sample_dir, query, truth, folds, fold, least_accuracy
):
    rows = [row.asDict() for row in query(spark, sample_dir).collect()]
    true_labels = dict(fetch(sample_dir, truth))
    assert sorted((row["doc_id"],) for row in rows) == fetch(
        sample_dir, "SELECT doc_id FROM documents ORDER BY 1"
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % folds == fold)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    held_out_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    is_correct = [
        row.get("lang_pred", row.get("predicted")) == true_labels[row["doc_id"]]
        for row in held_out_rows
    ]
    assert np.mean(is_correct) >= least_accuracy


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    votes = rng.random((len(true_labels), 7)) < np.where(
        true_labels[:, None], 0.6, [0.01, 0.02, 0.05, 0.1, 0.02, 0.03, 0.6]
    )
    votes = np.column_stack([votes, votes[:, 3]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.zeros((2, len(counts))))
    assert model.accuracies == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.04
    )
    assert model.correlations[3, 7] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    correlated_pattern = np.isin(np.arange(8), [3, 7])
    expected = true_labels[(votes == correlated_pattern).all(axis=1)].mean()
    assert model.posterior(correlated_pattern[None]) == pytest.approx(
        expected, abs=0.03
    )


def test_label_model_detects_two_abuse_types_with_few_labels_in_large_corpus():
    rng = np.random.default_rng(0)
    classes = rng.choice(3, 3000, p=[0.9, 0.05, 0.05])
    vote_rates = np.array([[0.0] * 8, [1.0] * 2 + [0.0] * 6, [0.0] * 2 + [0.8] * 6])
    votes = rng.random((len(classes), 8)) < vote_rates[classes]
    patterns, pattern_ids = np.unique(votes, axis=0, return_inverse=True)
    label_counts = np.stack(
        [np.bincount(pattern_ids, classes == 0), np.bincount(pattern_ids, classes > 0)]
    )
    model = fit_label_model(patterns, 10**6 * label_counts.sum(axis=0), label_counts)
    assert ((model.posterior(votes) > 0.5) == (classes > 0)).all()


def test_heavily_duplicated_two_vote_pattern_stays_positive_without_labels():
    patterns = (np.arange(16)[:, None] >> np.arange(4) & 1).astype(bool)
    counts = np.array([1000, 4, 4, 64, *[3] * 12])
    model = fit_label_model(patterns, counts, np.zeros((2, 16)))
    assert model.posterior(patterns[patterns.sum(axis=1) > 1]).min() > 0.5


def test_labels_override_correlated_false_positive_votes():
    patterns = np.array([[0, 0, 0, 0, 0], [1, 1, 1, 0, 0], [0, 0, 0, 1, 1]], bool)
    model = fit_label_model(
        patterns, np.array([9e8, 5e7, 5e7]), np.array([[90, 0, 5], [0, 5, 0]])
    )
    assert (model.posterior(patterns) > 0.5).tolist() == [False, True, False]


def test_toxicity_model_generalizes_beyond_labelling_functions_without_labels(spark):
    rng = random.Random(1)
    insults = ["idiot", "pathetic", "scum", "crap"]
    toxic = [
        f"{prose(n)} {' '.join(rng.sample(insults, rng.randint(1, 3)))} zorblax"
        for n in range(60)
    ]
    docs = documents(
        spark, [*enumerate([*toxic, *map(prose, range(60, 400))]), *edge_case_rows()]
    )
    model = fit_toxicity_model(with_clashing_columns(docs), labels(spark, []))
    trailing_insult_text = f"{prose('long', 7000)} ZORBLAX, idiot!"
    test_docs = documents(
        spark,
        [(1, trailing_insult_text), (2, "zorblax"), (3, prose(900)), *edge_case_rows()],
    )
    rows = score_toxicity(with_clashing_columns(test_docs), model).collect()
    scores = {row.doc_id: row.score for row in rows}
    benign_rows = [row for row in rows if row.doc_id not in (1, 2)]
    assert (
        scores[1] >= 0.3
        and scores[2] > 5 * max(row.score for row in benign_rows)
        and len(rows) == test_docs.count()
    )


def test_toxicity_model_learns_foreign_insults_and_inflections_from_labels(spark):
    rng = random.Random(2)
    suffixes = ["a", "os", "en", "ix", "um"]
    toxic = [
        f"{prose(n)} "
        + " ".join(f"gruzvy{suffix}" for suffix in rng.sample(suffixes, 2))
        for n in range(60)
    ]
    docs = documents(spark, enumerate([*toxic, *map(prose, range(60, 400))]))
    label_rows = [(n, int(n < 60)) for n in range(0, 400, 3)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    scored_df = score_toxicity(
        docs.union(documents(spark, [(-1, "gruzvyest")])),
        fit_toxicity_model(docs, labels(spark, label_rows)),
    )
    assert {row.doc_id for row in scored_df.where("score >= 0.3").collect()} == set(
        range(-1, 60)
    )


def test_toxicity_model_learns_cooccurring_terms_but_not_terms_from_duplicated_text(
    spark,
):
    rng = random.Random(3)
    insults = ["idiot", "pathetic", "scum", "crap", "moron"]
    toxic = [
        f"{prose(n)} {' '.join(rng.sample(insults, rng.randint(1, 3)))} zorblax"
        for n in range(50)
    ]
    toxic += [f"{prose(n)} zorblax" for n in range(50, 60)]
    toxic += [
        f"{prose('copied')} Copy {n} of quenwick, idiot, scum." for n in range(60)
    ]
    benign = [prose(n) + " quenwick" * (n < 110) for n in range(100, 1100)]
    docs = documents(spark, enumerate([*toxic, *benign]))
    insufficient_labels_df = labels(spark, [(50, 1)])
    scored_df = score_toxicity(docs, fit_toxicity_model(docs, insufficient_labels_df))
    assert {row.doc_id for row in scored_df.where("score >= 0.3").collect()} == set(
        range(len(toxic))
    )


@pytest.mark.parametrize("changed_words", [0, 10])
def test_heavily_duplicated_long_toxic_text_does_not_mask_other_abuse(
    spark, changed_words
):
    # The insults and the duplicated text are synthetic.
    rng = random.Random(4)
    insults = ["gruzvy", "zorblax", "quenwick", "phlargh"]
    toxic = [f"{prose(n)} {' '.join(rng.sample(insults, 2))}" for n in range(60)]
    words = vocabulary("cfghjpqvwxyz", 2000, seed=4)
    for _ in range(200):
        changed_positions = rng.sample(range(len(words)), changed_words)
        toxic.append(
            " ".join(
                "and" if n in changed_positions else word
                for n, word in enumerate(words)
            )
            + " idiot scum"
        )
    docs = documents(spark, enumerate([*toxic, *map(prose, range(260, 600))]))
    labels_df = labels(spark, [(n, int(n < len(toxic))) for n in range(0, 600, 2)])
    scored_df = score_toxicity(docs, fit_toxicity_model(docs, labels_df))
    assert {row.doc_id for row in scored_df.where("score >= 0.3").collect()} == set(
        range(len(toxic))
    )


def test_terms_beyond_max_terms_are_mined_in_next_pass(spark):
    insults = ["gruzvy", "zorblax", "quenwick", "phlargh"]
    docs = documents(
        spark, [(n, prose(n) + f" {insults[n % 4]}" * (n < 60)) for n in range(400)]
    )
    labels_df = labels(spark, [(n, int(n < 60)) for n in range(0, 400, 3)])
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, labels_df, WeakSupervisionConfig(max_terms=3))
    )
    assert {row.doc_id for row in scored_df.where("score >= 0.3").collect()} == set(
        range(60)
    )


def test_toxicity_model_learns_rare_terms_when_corpus_far_exceeds_training_sample(
    spark,
):
    # The insults are synthetic.
    rng = random.Random(5)
    insults = ["idiot", "pathetic", "scum", "crap", "loathe", "moron", "vile"]
    toxic = [
        f"{prose(n)} {' '.join(rng.sample(insults, 3))}" + " zorblax" * (n < 10)
        for n in range(200)
    ]
    toxic += [f"{prose(200)} zorblax"]
    docs = documents(spark, enumerate([*toxic, *map(prose, range(201, 4000))]))
    model = fit_toxicity_model(
        docs, labels(spark, []), WeakSupervisionConfig(max_examples=200)
    )
    test_docs = documents(spark, [(1, "zorblax"), (2, "quenwick")])
    scores = {
        row.doc_id: row.score for row in score_toxicity(test_docs, model).collect()
    }
    assert (
        hash_vocabulary(["zorblax"])[0] in model.voters.mined
        and scores[1] > 5 * scores[2]
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 5))
    features = FourierFeatures.draw(
        np.ones(5), KernelRidgeConfig(features=20_000, bandwidth=2)
    ).of(points)
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), abs=0.04
    )


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(1)
    values = rng.random(14) + np.arange(14) / 14
    weights = rng.integers(1, 9, 14)

    def mean(start: int, end: int) -> float:
        return np.average(values[start:end], weights=weights[start:end])

    expected = [
        max(min(mean(start, end) for end in range(i + 1, 15)) for start in range(i + 1))
        for i in range(14)
    ]
    assert isotonic_regression(values, weights) == pytest.approx(expected)


def test_quality_scores_are_calibrated_on_noisy_labels_and_defined_for_edge_cases(
    spark,
):
    rng = random.Random(3)
    texts = [
        prose(n, 3 + n % 7).replace(" ", " ## " if n % 2 else " ") for n in range(1500)
    ]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), *edge_case_rows()])
    )
    label_rows = [(n, int(rng.random() < (0.1 if n % 2 else 0.8))) for n in range(1200)]
    label_rows += [
        (0, 0),
        (0, 1),
        (1, None),
        (None, 1),
        *((doc_id, 0) for doc_id, _ in edge_case_rows()),
    ]
    rows = score_quality(
        docs, fit_quality_model(docs, labels(spark, label_rows))
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    means = [
        np.mean([scores[n] for n in range(start, 1500, 2)]) for start in (1200, 1201)
    ]
    assert (
        means == pytest.approx([0.8, 0.1], abs=0.06)
        and scores[10_000] == scores[10_001]
    )
    ranked_scores = [row.score for row in sorted(rows, key=lambda row: row.ridge_score)]
    assert (
        ranked_scores == sorted(ranked_scores)
        and 0 <= ranked_scores[0] <= ranked_scores[-1] <= 1
        and len(rows) == docs.count()
    )


@pytest.mark.parametrize("count", [4, 6, 7, 20])
def test_decoding_corrects_single_bit_error(count):
    code = build_code_matrix(count)
    assert (abs(code.sum(axis=0)) < count).all()
    model = LanguageModel(
        LanguageIdConfig(), [], code, np.zeros(0), np.ones(code.shape)
    )
    for error_mask in np.eye(code.shape[1]):
        assert model.losses(code * (1 - 2 * error_mask)).argmin(
            axis=1
        ).tolist() == list(range(count))


def test_language_id_handles_nine_languages_ambiguous_text_and_edge_cases(spark):
    vocabularies = {
        f"l{n}": vocabulary("abdeiklmnorstu" if n else "абвгдеклмнор", 300, seed=n)
        for n in range(9)
    }
    train_rows = [
        (lang, prose(n, 6, vocabularies[lang]))
        for lang in vocabularies
        for n in range(200 if lang == "l1" else 20)
    ]
    train_rows += [("l1", None), ("l1", "123"), (None, prose(1))]
    model = fit_language_model(
        with_clashing_columns(
            create_local_df(spark, train_rows, "lang string, text string")
        )
    )

    test_rows = [
        (n, prose(f"new {n}", 3, vocabularies[f"l{n % 9}"])) for n in range(90)
    ]
    test_rows += [(100, "12 + 3!"), (101, "q"), *edge_case_rows()]
    rows = identify_languages(
        with_clashing_columns(documents(spark, test_rows)), model
    ).collect()
    results = {row.doc_id: row for row in rows}
    assert all(
        results[n].lang_pred == f"l{n % 9}" != results[n].runner_up
        and not results[n].ambiguous
        for n in range(90)
    )
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {
        100,
        10_000,
        10_001,
        10_002,
        None,
    }
    assert (
        results[101].ambiguous
        and len(rows) == len(test_rows)
        and all(0 <= row.score <= 1 for row in rows)
    )


@pytest.mark.parametrize(
    "taught, expected", [([], ("und", 0)), (["a"], ("a", 1)), (["b", "a"], ("a", 0.5))]
)
def test_language_id_with_zero_one_or_tied_languages(spark, taught, expected):
    model = fit_language_model(
        create_local_df(
            spark, [(lang, "same text") for lang in taught], "lang string, text string"
        )
    )
    assert (
        identify_languages(documents(spark, [(1, "text")]), model)
        .select("lang_pred", "score")
        .first()
        == expected
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_models_handle_empty_corpus(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "text")])
    toxicity_model = fit_toxicity_model(empty_df, labels(spark, []))
    quality_model = fit_quality_model(empty_df, labels(spark, []))
    assert (
        score_toxicity(single_doc_df, toxicity_model).first().score < 0.3
        and score_quality(single_doc_df, quality_model).first().score == 0.5
    )
    assert (
        score_toxicity(empty_df, toxicity_model).collect()
        == score_quality(empty_df, quality_model).collect()
        == []
    )
