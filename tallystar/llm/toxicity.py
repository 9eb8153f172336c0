"""Toxicity scoring with weak supervision.

Lexicons and patterns act as labelling functions (voters) on every document. A generative label model estimates their
accuracies and correlations from the whole corpus and combines their votes into soft labels. A linear classifier is
trained on those labels, so it generalises to words that no voter covers. The built-in voters are English; any
hand-labelled documents are used to mine additional lexicons in the corpus's own languages, and to anchor the label
model. The mined lexicons are then expanded with words that co-occur with known terms in unlabelled text (Riloff and
Jones, "Learning Dictionaries for Information Extraction by Multi-Level Bootstrapping", 1999).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, xxhash64, zeroifnull

from tallystar.llm.corpus import (
    draw,
    prepare_for_python_workers,
    is_sampled,
    average_labels,
    apply_text_udf,
    with_struct_fields,
)
from tallystar.llm.label_model import LabelModel, fit_label_model
from tallystar.llm.term_models import (
    LinearModel,
    Terms,
    find_cooccurring_words,
    compute_minhash_bands,
    duplicate_weight,
    downweight_duplicates,
    select_terms,
    find,
    fit_logistic_regression,
    build_term_sets,
    hash_vocabulary,
)
from tallystar.operators.sieve import may_be_listed
from tallystar.runtime import stage, temporary_stages

# Common abusive English words, by category. Each list is one voter.
LEXICONS = {
    "insults": "clown coward cretin dumb fool idiot idiots imbecile jerk loser losers moron morons stupid",
    "contempt": "despicable disgusting pathetic repulsive revolting ugly useless vile worthless",
    "dehumanising": "filth garbage parasite parasites scum subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit crap fuck fucking shit",
    "hostility": "despise hate loathe",
}
# RE2 patterns for abusive phrasing. Each is one voter.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such|nothing but|just) an? ",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will) (?:kill|hurt|destroy|beat) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you)\b",
    "masked_word": r"[A-Za-z][*@#]{1,4}[A-Za-z]{1,3}\s",
    "shouting": r"[A-Z]{3} [A-Z]{3,}!!",
}
# Mined words are hash-partitioned across voters, so several distinct matches provide stronger evidence than one.
MINED_WORD_VOTERS = 6
MINED_STEM_VOTERS = 3
# Vote pattern counts are collected to the driver, and each voter can double the number of patterns.
MAX_VOTERS = 22
# The classifier gives unseen words no weight, so sample about this many texts for each rare co-occurring word.
EXAMPLES_PER_COOCCURRING_WORD = 20


@dataclass(frozen=True)
class WeakSupervisionConfig:
    """Voter definitions and training limits.

    Attributes:
        lexicons: name -> space-separated words. A lexicon fires if a text contains any of them.
        patterns: name -> RE2 pattern.
        max_labelled: approximate limit on the hand-labelled documents used to mine terms and anchor the label model.
        max_examples: approximate number of soft-labelled documents used to train the classifier, plus a few for each
            rare co-occurring word. Votes and co-occurring words are counted over the full corpus.
        max_terms: number of candidate terms collected per pass, for mining and for the classifier. Passes repeat
            until no term reaches ``min_gain``.
        error_cost: false positive cost, as the number of toxic documents with a term needed to offset one non-toxic one.
        min_gain: minimum number of otherwise uncovered toxic documents that a mined term must cover.
        min_nats: minimum log-likelihood ratio by which a co-occurring word's toxicity must exceed the corpus base rate.
    """

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    max_labelled: int = 20_000
    max_examples: int = 40_000
    max_terms: int = 1000
    error_cost: float = 4.0
    min_gain: float = 2.0
    min_nats: float = 10.0


class Voters(NamedTuple):
    """All voters, in vote matrix column order: lexicons, patterns, mined words, and other words with a mined stem."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]
    mined: np.ndarray

    @property
    def names(self) -> list[str]:
        word_voter_names = [f"mined_words_{i}" for i in range(MINED_WORD_VOTERS)]
        return [
            *self.lexicons,
            *self.patterns,
            *word_voter_names,
            *(f"mined_stems_{i}" for i in range(MINED_STEM_VOTERS)),
        ]

    @property
    def terms(self) -> np.ndarray:
        """The sorted, distinct hashes of all mined and lexicon terms."""
        return np.unique(np.concatenate([self.mined, *self.lexicons.values()]))

    def vote(self, texts: pa.Array) -> np.ndarray:
        terms = Terms.of(texts)
        word_hashes = terms.hashes[0]
        votes = np.zeros((len(texts), len(self.names)), bool)
        for voter_index, lexicon in enumerate(self.lexicons.values()):
            votes[terms.texts[find(word_hashes, lexicon)[0]], voter_index] = True
        for voter_index, pattern in enumerate(
            self.patterns.values(), len(self.lexicons)
        ):
            votes[:, voter_index] = pc.match_substring_regex(texts, pattern).to_numpy(
                False
            )
        word_matches = find(word_hashes, self.mined)[0]
        stem_matches = np.setdiff1d(
            find(terms.hashes[1:].ravel(), self.mined)[0] % max(len(word_hashes), 1),
            word_matches,
        )
        mined_offset = len(self.lexicons) + len(self.patterns)
        votes[
            terms.texts[word_matches],
            mined_offset + word_hashes[word_matches] % MINED_WORD_VOTERS,
        ] = True
        votes[
            terms.texts[stem_matches],
            mined_offset
            + MINED_WORD_VOTERS
            + word_hashes[stem_matches] % MINED_STEM_VOTERS,
        ] = True
        return votes


class ToxicityModel(NamedTuple):
    """The fitted classifier, with the voters and label model that produced its training labels."""

    voters: Voters
    label_model: LabelModel
    classifier: LinearModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: WeakSupervisionConfig = WeakSupervisionConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on a corpus and ``labels``, which has ``doc_id`` and ``label`` (1: toxic) and may be empty.

    Labels that are null or match no document are ignored, and multiple labels for a document are averaged. Null texts
    are treated as empty, and exact and near duplicates are downweighted. A model fitted on an empty corpus gives every
    text the same low score.
    """
    lexicons = {
        name: hash_vocabulary(words.split()) for name, words in config.lexicons.items()
    }
    voters = Voters(lexicons, dict(config.patterns), hash_vocabulary([]))
    if len(voters.names) > MAX_VOTERS:
        raise ValueError(
            f"{len(voters.names)} voters are more than {MAX_VOTERS}; merge some lexicons or patterns"
        )

    with temporary_stages():
        targets = stage(
            draw(average_labels(labels), col("doc_id"), config.max_labelled)
        )
        texts = docs.select(col("doc_id").cast("long"), "text")
        candidate_docs = texts.where(may_be_listed(targets.select("doc_id")))
        labelled = stage(
            candidate_docs.join(targets, "doc_id").select("text", "target")
        )
        selection_args = config.max_terms, config.error_cost, config.min_gain
        voters = voters._replace(
            mined=select_terms(downweight_duplicates(labelled), *selection_args).picked
        )
        cooccurring_words, doc_frequencies = _mine_cooccurring_words(
            voters, texts, labelled, config.min_nats
        )
        voters = voters._replace(
            mined=np.union1d(
                voters.mined, np.setdiff1d(cooccurring_words, voters.terms)
            )
        )
        label_model = _fit_label_model_from_votes(voters, texts, labelled)
        sample = _sample_training_texts(
            texts, cooccurring_words, doc_frequencies, config.max_examples
        )
        examples = downweight_duplicates(
            stage(_with_soft_labels(sample, voters, label_model))
        )
        vocabulary = np.union1d(
            select_terms(examples, *selection_args).candidates, voters.terms
        )
        return ToxicityModel(
            voters,
            label_model,
            fit_logistic_regression(
                build_term_sets(examples, vocabulary), label_model.priors[1]
            ),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 to every row, based only on the row's full text.

    Null and empty texts score the same as a text with no predictive terms, and identical texts get identical scores. An
    empty corpus returns no rows. Other columns are passed through unless an output column has the same name.
    """
    classifier = model.classifier
    return with_struct_fields(
        prepare_for_python_workers(docs),
        apply_text_udf(
            lambda texts: {"score": classifier.score(texts)}, "score double"
        ),
    )


def _mine_cooccurring_words(
    voters: Voters, texts: DataFrame, labelled: DataFrame, min_nats: float
) -> tuple[np.ndarray, ...]:
    """Return words found mostly in texts that an initial label model rates as toxic, with their document frequencies."""
    model = _fit_label_model_from_votes(voters, texts, labelled)
    base_rate = float(model.priors[1])
    return find_cooccurring_words(
        texts,
        lambda batch: model.posterior(voters.vote(batch)),
        voters.terms,
        base_rate,
        min_nats,
    )


def _sample_training_texts(
    texts: DataFrame,
    cooccurring_words: np.ndarray,
    doc_frequencies: np.ndarray,
    sample_size: int,
) -> DataFrame:
    """Sample about ``sample_size`` texts, additionally oversampling those that contain a rare co-occurring word."""
    base_fraction = sample_size / max(texts.count(), 1)
    word_fractions = np.minimum(EXAMPLES_PER_COOCCURRING_WORD / doc_frequencies, 1)

    def compute_sample_fractions(batch: pa.Array) -> dict:
        (text_ids, vocab_indices), fractions = Terms.of(batch).held(
            cooccurring_words
        ), np.full(len(batch), base_fraction)
        np.maximum.at(fractions, text_ids, word_fractions[vocab_indices])
        return {"share": fractions}

    sample_fraction = (
        apply_text_udf(compute_sample_fractions, "share double")["share"]
        if (word_fractions > base_fraction).any()
        else lit(base_fraction)
    )
    return prepare_for_python_workers(
        texts.where(is_sampled(xxhash64("doc_id", "text"), sample_fraction)).select(
            "text"
        )
    )


def _with_soft_labels(texts: DataFrame, voters: Voters, model: LabelModel) -> DataFrame:
    return with_struct_fields(
        texts,
        apply_text_udf(
            lambda batch: {"target": model.posterior(voters.vote(batch))},
            "target double",
        ),
    )


def _fit_label_model_from_votes(
    voters: Voters, texts: DataFrame, labelled: DataFrame
) -> LabelModel:
    """Fit the label model on vote pattern counts from ``texts`` and its labelled subset, downweighting duplicates."""
    voter_bits = 1 << np.arange(len(voters.names))

    def compute_votes_and_band(batch: pa.Array) -> dict:
        return {
            "votes": voters.vote(batch) @ voter_bits,
            "band": compute_minhash_bands(batch, 1)[:, 0],
        }

    combined_df = prepare_for_python_workers(texts.select("text")).unionByName(
        labelled, allowMissingColumns=True
    )
    aggregations = (
        count("*").alias("rows"),
        count("target").alias("known"),
        zeroifnull(F.sum("target")).alias("toxic"),
    )
    groups = (
        with_struct_fields(
            combined_df, apply_text_udf(compute_votes_and_band, "votes long, band long")
        )
        .groupBy("votes", "band")
        .agg(*aggregations)
    )
    weight = duplicate_weight(greatest(col("rows") - col("known"), lit(1)))
    pattern_counts = groups.groupBy("votes").agg(
        *(F.sum(weight * col(name)) for name in ("rows", "known", "toxic"))
    )
    patterns, row_counts, labelled_counts, toxic_counts = (
        column.to_numpy()
        for column in pattern_counts.toArrow().sort_by("votes").columns
    )
    return fit_label_model(
        patterns[:, None] & voter_bits > 0,
        row_counts - 2 * labelled_counts,
        np.stack([labelled_counts - toxic_counts, toxic_counts]),
    )
