"""Document toxicity scoring on deobfuscated text.

A lexicon of whole words and prefixes (to cover inflections) is learned from labelled examples. A
deobfuscated text's evidence is the sum of the weights of its distinct words. Long texts accumulate
some evidence by chance, so the excess over that baseline is measured in standard deviations and
mapped to a probability by logistic regression.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    left,
    posexplode,
    xxhash64,
)

from cadencia.llm.batches import BatchIterator, map_partial_counts, with_text_columns
from cadencia.llm.character_model import CharacterModel
from cadencia.llm.deobfuscation import DECODING_BLOCK_BYTES, deobfuscate, restore_texts
from cadencia.llm.frames import materialize
from cadencia.llm.texts import (
    distinct_pairs,
    flatten,
    extract_alpha_words,
    factorize,
    hash_shingles,
)
from cadencia.operators.sampling import hashed_uniform

STEM_LENGTHS = range(4, 9)

# A prefix becomes a term only if it has this many distinct toxic-leaning continuations, such as
# "idiot", "idiots" and "idiotic". This stops one insult from flagging every word with its prefix.
STEM_BRANCHES = 3

# Priors: the expected number of toxic terms, and the expected ratio of toxic to clean texts among
# those that contain such a term.
EXPECTED_TERMS = 30
EXPECTED_ODDS = 8

# Minimum posterior probability of being toxic for a term to be included in the lexicon.
MIN_POSTERIOR = 0.05

# Examples are near-duplicates if both MinHashes match in any LSH band.
DEDUP_BANDS = 4
DEDUP_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, baseline evidence per word of clean text, and the two logistic coefficients.

    A term with a trailing space is a whole word; any other term is a prefix.
    """

    characters: CharacterModel
    weights: dict[str, float]
    luck: float
    curve: tuple[float, float]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    char_model: CharacterModel,
    label: str = "toxic",
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a lexicon of all well-supported terms on the deobfuscated documents listed in `labels`.

    Samples at most `max_examples` labelled ids, taking the lowest hashes. Exact and near-duplicates
    count once; otherwise every rare word in a heavily duplicated toxic text would look toxic. Null
    ids and labels other than 0 and 1 are ignored. With no examples, every text scores 0.5.
    """
    sample = _sample_and_deobfuscate(docs, labels, char_model, label, max_examples)
    sample = _deduplicate_examples(sample, max_examples)
    num_toxic, num_examples = sample.agg(count_if("toxic"), count("*")).first()
    base_rate = (num_toxic + 1) / (num_examples + 2)
    counts = map_partial_counts(
        sample, _count_terms, "term string, toxic long, clean long"
    )
    counts = materialize(
        counts.groupBy("term").sum().toDF("term", "toxic", "clean"), "term-counts"
    )
    prior_odds = min(EXPECTED_TERMS / max(counts.count(), 1), 0.1)
    terms, toxic_counts, clean_counts = _select_informative_terms(
        counts, base_rate, prior_odds
    )

    def compute_weights(held_out_toxic: int, held_out_clean: int) -> np.ndarray:
        doc_counts = toxic_counts.to_numpy() - held_out_toxic, np.maximum(
            clean_counts.to_numpy() - held_out_clean, 0
        )
        return np.array(
            [_weight(t, c, base_rate, prior_odds) for t, c in zip(*doc_counts)]
        )

    # Fit the regression on leave-one-out weights, so each example is scored like unseen text.
    loo_weights = {"if_toxic": compute_weights(1, 0), "if_clean": compute_weights(0, 1)}
    evidence_df = with_text_columns(
        sample,
        lambda texts: _compute_evidence(texts, terms, loo_weights),
        "words long, if_toxic double, if_clean double",
    ).selectExpr("if(toxic, if_toxic, if_clean) AS evidence", "words", "toxic")
    evidence, word_counts, is_toxic = (
        column.to_numpy() for column in evidence_df.toArrow().columns
    )
    baseline = float(evidence[~is_toxic].sum() / max(word_counts[~is_toxic].sum(), 1))
    coefficients = _fit_logistic_regression(
        _build_features(evidence, word_counts, baseline), is_toxic
    )
    lexicon = {
        term: weight
        for term, weight in zip(terms.to_pylist(), compute_weights(0, 0).tolist())
        if weight
    }
    return ToxicityModel(char_model, lexicon, baseline, coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, 1 if >= `threshold`.

    Null and empty texts are scored with zero evidence. Rows are scored independently, without a
    shuffle, so identical texts get identical scores and an empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = with_text_columns(
        docs,
        lambda texts: _score(texts, broadcast_model.value),
        "score double",
        DECODING_BLOCK_BYTES,
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _score(texts: pa.Array, model: ToxicityModel) -> dict:
    terms = pa.array(list(model.weights), pa.string())
    weights = np.array(list(model.weights.values()))
    text_stats = _compute_evidence(
        restore_texts(texts, model.characters), terms, {"evidence": weights}
    )
    return {
        "score": _sigmoid(
            (_build_features(**text_stats, luck=model.luck) * model.curve).sum(axis=1)
        )
    }


def _sample_and_deobfuscate(
    docs: DataFrame,
    labels: DataFrame,
    char_model: CharacterModel,
    label: str,
    max_examples: int,
) -> DataFrame:
    """Return a deobfuscated sample, drawn from the labels alone to avoid shuffling text."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label).isin(0, 1))
    valid_labels = valid_labels.select(
        "doc_id", (col(label) == 1).alias("toxic")
    ).distinct()
    # Pre-filter with a loose cutoff so that no task has to emit a full sample for the limit.
    sample_key = hashed_uniform("doc_id")
    cutoff = (2 * max_examples + 100) / max(valid_labels.count(), 1)
    sampled_labels = (
        valid_labels.filter(sample_key <= cutoff)
        .orderBy(sample_key, "toxic")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return deobfuscate(examples, char_model).selectExpr(
        "restored_text AS text", "toxic"
    )


def _deduplicate_examples(examples: DataFrame, max_examples: int) -> DataFrame:
    """Keep examples ranked first in all their LSH bands. Only duplicate ids can exceed the limit."""
    banded = with_text_columns(examples, _compute_band_keys, "keys array<long>")
    banded = materialize(
        banded.withColumn("example", xxhash64("text", "toxic")), "banded-examples"
    )
    representatives = (
        banded.select("example", "toxic", posexplode("keys").alias("band", "key"))
        .groupBy("toxic", "band", "key")
        .agg(F.min("example").alias("example"))
        .groupBy("example")
        .count()
        .filter(col("count") == DEDUP_BANDS)
        .orderBy("example")
        .limit(max_examples)
    )
    distinct_examples = banded.select("example", "text", "toxic").dropDuplicates(
        ["example"]
    )
    return materialize(
        distinct_examples.join(representatives, "example", "left_semi").drop("example"),
        "examples",
    )


def _compute_band_keys(texts: pa.Array) -> dict:
    hashes, text_indices = hash_shingles(texts, DEDUP_SHINGLE_WORDS)
    signatures = np.full((2 * DEDUP_BANDS, len(texts)), 2**64 - 1, np.uint64)
    for min_hashes in signatures:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
        np.minimum.at(min_hashes, text_indices, hashes)
    keys = (signatures[:DEDUP_BANDS] ^ signatures[DEDUP_BANDS:]).view(np.int64)
    return {"keys": pa.array(keys.T.tolist(), pa.list_(pa.int64()))}


def _expand_terms(words: pa.Array) -> list[pa.Array]:
    """Expand each word into its whole-word term and a prefix for each of `STEM_LENGTHS`."""
    whole_words = pc.binary_join_element_wise(words, "", " ")
    return [
        whole_words,
        *(pc.utf8_slice_codeunits(whole_words, 0, length) for length in STEM_LENGTHS),
    ]


def _count_terms(blocks: BatchIterator) -> BatchIterator:
    """Count the toxic and clean texts that contain each term, per block."""
    for block in blocks:
        words, text_indices = flatten(extract_alpha_words(block["text"]))
        word_ids, vocabulary = factorize(words)
        text_indices, word_ids = distinct_pairs(text_indices, word_ids)
        forms = _expand_terms(vocabulary)
        term_ids, terms = factorize(pa.concat_arrays(forms))
        term_ids = term_ids.reshape(len(forms), len(vocabulary))[:, word_ids]
        text_indices, term_ids = distinct_pairs(
            np.tile(text_indices, len(forms)), term_ids.ravel()
        )
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        counts = [
            np.bincount(term_ids[mask], minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch([terms, *counts], ["term", "toxic", "clean"])


def _select_informative_terms(
    counts: DataFrame, base_rate: float, prior_odds: float
) -> list[pa.Array]:
    """Collect terms and their counts if the weight is positive with one clean example held out."""

    def has_weight(toxic_counts: pa.Array, clean_counts: pa.Array) -> pa.Array:
        doc_counts = zip(toxic_counts.to_pylist(), clean_counts.to_pylist())
        weights = [
            _weight(t, max(c - 1, 0), base_rate, prior_odds) for t, c in doc_counts
        ]
        return pa.array(np.array(weights) > 0)

    term, toxic_count = col("term"), col("toxic")
    candidates = counts.filter(
        (toxic_count > 1) & (toxic_count > base_rate * (toxic_count + col("clean")))
    )
    informative = candidates.filter(arrow_udf(has_weight, "boolean")("toxic", "clean"))
    stems = (
        counts.filter((toxic_count > 1) & (toxic_count > col("clean")))
        .groupBy(left(term, F.length(term) - 1).alias("term"))
        .agg(count("*").alias("branches"))
    )
    supported = informative.join(stems, "term", "left").filter(
        term.endswith(" ") | (col("branches") >= STEM_BRANCHES)
    )
    columns = supported.drop("branches").toArrow().sort_by("term").columns
    return [column.combine_chunks() for column in columns]


def _weight(
    toxic_count: int, clean_count: int, base_rate: float, prior_odds: float
) -> float:
    """Return the log ratio of the overall clean rate to a term's clean rate, times its posterior.

    The posterior probability that the term is toxic compares two models of the counts: the base
    rate, and a toxic rate drawn from a beta prior with the expected odds.
    """
    alpha = toxic_count + EXPECTED_ODDS
    toxic_loglik = (
        math.lgamma(alpha)
        + math.lgamma(clean_count + 1)
        - math.lgamma(alpha + clean_count + 1)
    )
    neutral_loglik = toxic_count * math.log(base_rate) + clean_count * math.log(
        1 - base_rate
    )
    posterior = _sigmoid(
        math.log(prior_odds * EXPECTED_ODDS) + toxic_loglik - neutral_loglik
    )
    toxic_rate = (toxic_count + base_rate) / (toxic_count + clean_count + 1)
    log_ratio = max(math.log((1 - base_rate) / (1 - toxic_rate)), 0)
    return posterior * log_ratio if posterior >= MIN_POSTERIOR else 0.0


def _compute_evidence(
    texts: pa.Array, terms: pa.Array, weight_sets: dict[str, np.ndarray]
) -> dict:
    """Count each text's distinct `words` and sum each word's top term weight, per weight set."""
    words, text_indices = flatten(extract_alpha_words(texts))
    word_ids, vocabulary = factorize(words)
    text_indices, word_ids = distinct_pairs(text_indices, word_ids)
    text_stats = {"words": np.bincount(text_indices, minlength=len(texts))}
    matches = np.stack(
        [pc.index_in(form, terms).fill_null(-1) for form in _expand_terms(vocabulary)]
    )
    for name, weights in weight_sets.items():
        word_weights = np.append(weights, 0)[matches].max(axis=0)
        text_stats[name] = np.bincount(
            text_indices, word_weights[word_ids], len(texts)
        ).astype(float)
    return text_stats


def _build_features(evidence: np.ndarray, words: np.ndarray, luck: float) -> np.ndarray:
    z_scores = (evidence - luck * words) / np.sqrt(1 + luck * words)
    return np.column_stack([np.ones(len(words)), np.arcsinh(z_scores)])


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, l2_penalty: float = 0.1
) -> tuple:
    """Fit coefficients by Newton's method. The L2 penalty keeps them finite on separable data."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (is_toxic - probs) - l2_penalty * coefficients
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(np.abs(step).max(), 1)
    return tuple(coefficients.tolist())
