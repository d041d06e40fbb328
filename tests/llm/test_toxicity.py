"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import math
import random
from collections import Counter
from functools import cache
from itertools import groupby, product
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import regex

from cadencia.llm import queries
from cadencia.llm.character_model import fit_character_model
from cadencia.llm.deobfuscation import (
    REINTERPRETATION_COST,
    deobfuscate,
    restore_texts,
    get_run_candidates,
)
from cadencia.llm.tables import DOCUMENTS, LABELS
from cadencia.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    column,
    documents,
    create_numbered_docs,
    generate_text,
    with_colliding_columns,
)
from tests.support import create_df

INSULTS = ["idiot", "stupid", "loser", "fool"]
BENIGN_TEXT = "we saw a well known book in the hall and I will meet you at noon"


def example(seed):
    insults = f"{INSULTS[seed // 5 % 4]} {INSULTS[seed // 20 % 4]}" * (seed % 5 == 0)
    return f"{generate_text(seed, 20 + seed % 7 * 30)} {insults} {BENIGN_TEXT * (seed % 9 == 0)}"


TEXTS = [example(seed) for seed in range(400)]

OBFUSCATION_CASES = {
    "you 1d10t": "you idiot",
    "so $tup!d": "so stupid",
    "l0$3r!": "loser!",
    "the i d i o t left": "the idiot left",
    "s.t.u.p.i.d": "stupid",
    "stuuuupiiid foooool": "stupid fool",
    "5 t u p 1 d": "stupid",
    "IDI0T": "idiot",
    "st*pid": "stupid",
    "idioot": "idiot",
    "i  d  i  o  t": "idiot",
    "You id iot": "You idiot",
    "st up id": "stupid",
    "1d 10t": "idiot",
    "l o s e r  f o o l": "loser  fool",
    "stu piid": "stupid",
}


def reference_words(text):
    return "".join(c.lower()[0] if c.isalpha() else " " for c in text or "").split()


def reference_char_ngrams(text):
    return [
        f"   {word} "[i : i + 4]
        for word in reference_words(text)
        for i in range(len(word) + 1)
    ]


@cache
def plain_counts(texts=tuple(TEXTS)):
    """Count all character n-grams and their contexts. Context keys end in a null character."""
    counts = Counter()
    for gram, count in Counter(
        gram for text in texts for gram in reference_char_ngrams(text)
    ).items():
        for start in range(4):
            counts.update({gram[start:]: count, gram[start:-1] + "\0": count})
    return counts


@cache
def plain_chance(gram):
    lower_order_prob = plain_chance(gram[1:]) if len(gram) > 1 else 0.01
    return (plain_counts()[gram] + 10 * lower_order_prob) / (
        plain_counts()[gram[:-1] + "\0"] + 10
    )


def reference_lattice(line):
    """Yield (candidate, cost) pairs per run. Assumes the line is fully letter-spaced or not at all."""
    is_spaced = max(map(len, line.split())) == 1
    for part in regex.findall(" +|[^ ]+", line):
        word = part.strip("!|+*.-_~")
        is_plain_word = word.isalpha() and not regex.search(r"(.)\1(\1|(.)\3)", word)
        is_unobfuscated = is_plain_word or (part.isspace() and not is_spaced)
        for character, run in groupby(part):
            literal, *alternatives = get_run_candidates(character, len(list(run)))
            yield [
                literal,
                *(
                    (x, REINTERPRETATION_COST if is_unobfuscated else cost)
                    for x, cost in alternatives
                ),
            ]


def path_cost(path):
    text, channel_cost = path
    return channel_cost - sum(
        math.log(plain_chance(gram)) for gram in reference_char_ngrams(text)
    )


def plain_viterbi(line):
    paths = [("", 0)]
    for candidates in reference_lattice(line):
        extended = [
            (text + candidate, cost + step_cost)
            for text, cost in paths
            for candidate, step_cost in candidates
        ]
        paths = {
            path[0][-3:]: path for path in sorted(extended, key=path_cost)[::-1]
        }.values()
    return min(paths, key=path_cost)[0]


@pytest.fixture(scope="module")
def characters(spark):
    return fit_character_model(create_numbered_docs(spark, TEXTS))


def fit_model(spark, characters, texts, label_fn, **options):
    labels = create_df(
        spark, LABELS, [{"doc_id": n, "toxic": label_fn(n)} for n in range(len(texts))]
    )
    return fit_toxicity_model(
        with_colliding_columns(create_numbered_docs(spark, texts)),
        labels,
        characters,
        **options,
    )


@pytest.fixture(scope="module")
def model(spark, characters):
    toxic_prefix = generate_text(-5, 200) + " idiot bystander "
    texts = TEXTS + [toxic_prefix + word for word in generate_text(-6).split()]
    return fit_model(
        spark, characters, texts, lambda n: int(n % 5 == 0 or n >= len(TEXTS))
    )


def test_character_model_counts_all_ngrams_and_words(spark):
    expected = plain_counts(tuple(row["text"] for row in EDGE_CASE_ROWS))
    model = fit_character_model(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    )
    grams = np.array(
        [int(gram.encode("utf-16-be").hex(), 16) for gram in expected], np.uint64
    )
    assert model.counts(grams).tolist() == list(expected.values())
    assert model.table[::2].sum() == expected.total()
    word_counts = Counter(
        word for row in EDGE_CASE_ROWS for word in reference_words(row["text"])
    )
    overcounts = model.rarest_word_counts(pa.array(list(word_counts))) - list(
        word_counts.values()
    )
    assert model.words[::2].sum() == word_counts.total()
    assert overcounts.min() == 0 and np.mean(overcounts > 0) < 0.01


def test_restores_obfuscated_text_and_preserves_normal_text(spark, characters):
    normal_texts = [
        BENIGN_TEXT,
        "We met in 2024, at 10:30. It cost $5!",
        "well-known",
        "",
        generate_text(999),
    ]
    restored = deobfuscate(
        create_numbered_docs(spark, [*OBFUSCATION_CASES, *normal_texts, None]),
        characters,
    )
    assert column(restored, "restored_text") == [
        *OBFUSCATION_CASES.values(),
        *normal_texts,
        "",
    ]


def test_decodes_leetspeak_without_letters_and_preserves_numbers(spark):
    characters = fit_character_model(
        create_numbered_docs(spark, TEXTS + ["an ass to go to"] * 100)
    )
    numbers = "4 10 7000 2024 $20 5554550123"
    restored = restore_texts(pa.array(["@55", "455", "@$$.", numbers]), characters)
    assert restored.to_pylist() == ["ass", "ass", "ass.", numbers]


def test_batched_span_decoding_matches_full_line_viterbi(characters):
    lines = [
        f"{generate_text(pos, 3)} {word[:pos]}{insertion}{word[pos:]} {generate_text(-pos, 3)}".lower()
        for word in [*INSULTS, *generate_text(7, 20).split()]
        for pos in range(1, len(word))
        for insertion in (" ", "  ", word[pos], f" {word[pos]}", word[pos] * 6, "1")
    ]
    lines += [
        f"{word} {suffix}"
        for word in generate_text(8, 11).lower().split()
        for suffix in ("ka", "t0")
    ]
    with patch("cadencia.llm.deobfuscation._unfamiliar", return_value=[]):
        assert restore_texts(pa.array(lines), characters).to_pylist() == list(
            map(plain_viterbi, lines)
        )


def test_rare_and_foreign_words_are_not_merged(characters):
    texts = [
        "xq zv wy",
        generate_text(1, 300, "sch"),
        "мы идём в старый парк",
        generate_text(-77, 3000),
    ]
    assert restore_texts(pa.array(texts), characters).to_pylist() == texts


def test_restored_text_is_independent_of_batching(characters):
    rng = random.Random(1)
    fragments = [*"kaiot1503$@*!.- \n\0İ𐐀💃", "idi", "  ", "stup"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    unbatched = [
        restore_texts(pa.array([text]), characters)[0].as_py() for text in texts
    ]
    assert restore_texts(pa.array(texts), characters).to_pylist() == unbatched


@pytest.mark.parametrize(
    "stretch", ["1d10t", "k4-m1", "t0000k", "n*k!", "m 1 k a", "b00k5", "x9z"]
)
def test_decoder_finds_minimum_cost_path(characters, stretch):
    paths = [zip(*path) for path in product(*reference_lattice(stretch))]
    expected, _ = min(
        (("".join(text), sum(costs)) for text, costs in paths), key=path_cost
    )
    assert restore_texts(pa.array([stretch]), characters).to_pylist() == [expected]


def test_scores_match_reference_implementation(spark, model):
    def reference_score(text):
        words = set(reference_words(text))
        terms = model.weights.items()
        weights = [
            [weight for term, weight in terms if f"{word} ".startswith(term)]
            for word in words
        ]
        evidence = sum(max(word_weights, default=0) for word_weights in weights)
        baseline = model.luck * len(words)
        intercept, slope = model.curve
        log_odds = intercept + slope * math.asinh(
            (evidence - baseline) / math.sqrt(1 + baseline)
        )
        return 1 / (1 + math.exp(-log_odds))

    docs = create_numbered_docs(spark, [*TEXTS[:40], *OBFUSCATION_CASES, None])
    expected = map(
        reference_score, column(deobfuscate(docs, model.characters), "restored_text")
    )
    assert column(score_toxicity(docs, model), "score") == pytest.approx(list(expected))


def test_only_prefixes_shared_by_multiple_insults_get_high_weight(spark, characters):
    insults = ["idiot", "idiots", "idiotic", "trash"]
    texts = [
        f"{generate_text(n, 20)} {insults[n // 3 % 4] * (n % 3 == 0)}"
        for n in range(240)
    ]
    model = fit_model(spark, characters, texts, lambda n: int(n % 3 == 0))
    high_weight_terms = {term for term, weight in model.weights.items() if weight > 2}
    assert high_weight_terms == {"idiot", *(f"{insult} " for insult in insults)}


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    texts = [
        f"{generate_text(900)} {words}"
        for pair in OBFUSCATION_CASES.items()
        for words in pair
    ]
    scores = column(score_toxicity(create_numbered_docs(spark, texts), model), "score")
    assert scores[0::2] == scores[1::2] and min(scores) >= 0.7


def test_benign_words_from_duplicated_toxic_text_score_low(spark, model):
    texts = [generate_text(-5, 200) + " bystander", generate_text(901) + BENIGN_TEXT]
    assert (
        max(column(score_toxicity(create_numbered_docs(spark, texts), model), "score"))
        < 0.1
    )


def test_edge_case_rows_score_low_and_insults_at_end_of_long_text_are_detected(
    spark, model
):
    scored = score_toxicity(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS)), model
    )
    scores = [row.score for row in scored.collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.3 for score in scores
    )
    assert_extra_columns_preserved(scored, ["score", "predicted"])
    toxic_docs = create_numbered_docs(spark, [f"{LONG_TEXT} stup1d l o s e r"])
    assert column(score_toxicity(toxic_docs, model), "predicted") == [1]


def test_scores_default_to_one_half_without_valid_labels(spark, characters):
    untrained_model = fit_model(
        spark, characters, TEXTS[:4], lambda n: [None, 2][n % 2]
    )
    assert (
        column(
            score_toxicity(
                create_numbered_docs(spark, ["idiot", None]), untrained_model
            ),
            "score",
        )
        == [0.5] * 2
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    scored = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    rows = scored.join(LABELS.read(spark, sample_dir), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic == 1]) >= 0.7
    assert np.mean([row.predicted for row in rows if row.toxic == 0]) <= 0.02


def test_model_trained_on_larger_sample_does_not_flag_benign_sentences(
    spark, sample_dir
):
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs = DOCUMENTS.read(spark, larger_sample_dir)
    model = fit_toxicity_model(
        docs, LABELS.read(spark, larger_sample_dir), fit_character_model(docs)
    )
    benign_texts = [
        "Good morning.",
        "Close the door.",
        "We travel by train.",
        "Let us discuss the dish.",
    ]
    scored = score_toxicity(
        create_numbered_docs(spark, [*benign_texts, "you idiot", "you 1d10t"]), model
    )
    assert column(scored, "predicted") == [0, 0, 0, 0, 1, 1]
