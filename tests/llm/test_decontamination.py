"""The benchmark questions in these tests are synthetic."""

import random

import pytest
from pyspark.sql.functions import concat_ws, lit, lower, regexp_extract_all

from cadencia.llm import queries
from cadencia.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
    build_template,
    tokenize_words,
)
from cadencia.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    benchmark,
    doc,
    documents,
    create_numbered_docs,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

QUESTION_TEMPLATE = "{} runs {} each day while {} walks {}. How much farther than {} does {} get in a week?"
QUESTION = QUESTION_TEMPLATE.format("Maria", "5 km", "Tom", "3 km", "Tom", "Maria")
NUMERIC_ITEM = "2 3 5 7 11 13 17 19 23 29"
SHORT_ITEM = "which planet is closest to us"
BENCHMARK_ITEMS = [
    QUESTION,
    NUMERIC_ITEM,
    SHORT_ITEM,
    generate_text(100, 80),
    "too short",
    "",
    None,
    "Who wrote Don Quixote?",
]

# Case name -> (passage, expected item_id, expected changed_slots).
CASES = {
    "as written": (QUESTION, 0, 0),
    "other values": (
        QUESTION_TEMPLATE.format("Li", "twelve miles", "Ana", "2.5 miles", "Ana", "Li"),
        0,
        8,
    ),
    "inner capitals": (
        QUESTION_TEMPLATE.format(
            "McKay", "5 km", "DeShawn", "3 km", "DeShawn", "McKay"
        ),
        0,
        4,
    ),
    "longer values": (
        QUESTION_TEMPLATE.format(
            "Mary Ann", "twenty-five km", "O'Neil", "2 million km", "O'Neil", "Mary Ann"
        ),
        0,
        6,
    ),
    "lower case": (QUESTION.lower(), 0, 0),
    "upper case": (QUESTION.upper(), 0, 0),
    "title case": (QUESTION.title(), 0, 0),
    "other spacing": (QUESTION.replace(" ", ",\n  "), 0, 0),
    "twice": (f"{QUESTION} {QUESTION}", 0, 0),
    "inconsistent slots": (
        QUESTION_TEMPLATE.format("Li", "9 kg", "Ana", "4 cups", "Bo", "Eva"),
        None,
        0,
    ),
    "one inconsistent name": (
        QUESTION_TEMPLATE.format("Li", "9 m", "Ana", "4 m", "Ana", "Eva"),
        None,
        0,
    ),
    "a unit in the singular": (
        QUESTION_TEMPLATE.format("Li", "2 miles", "Bo", "1 mile", "Bo", "Li"),
        0,
        8,
    ),
    "a copy with one slip": (
        QUESTION_TEMPLATE.format("Maria", "5 km", "Tom", "3 km", "Tom", "Mara"),
        0,
        0,
    ),
    "a common phrase": (" ".join(generate_text(100, 80).split()[13:22]), None, 0),
    "a long excerpt": (" ".join(generate_text(100, 80).split()[13:33]), 3, 0),
    "the same numbers": (NUMERIC_ITEM, 1, 0),
    "other numbers": ("1 4 9 16 25 36 49 64 81 100", None, 0),
    "a short item": (SHORT_ITEM + "?", 2, 0),
    "part of a short item": ("which planet is closest to it", None, 0),
    "no evidence": ("too short", None, 0),
    "a quoted title": ("WHO WROTE DON QUIXOTE", None, 0),
    "a quoted question": ("Who wrote Don Quixote?", None, 0),
    "another question": ("Who wrote Moby Dick?", None, 0),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    texts = [
        f"{generate_text(n)} {case[0]} {generate_text(-n)}"
        for n, case in enumerate(CASES.values(), start=1)
    ]
    flagged = flag_contamination(
        create_numbered_docs(spark, texts), benchmark(spark, BENCHMARK_ITEMS)
    )
    return dict(zip(CASES, sorted(flagged.collect())))


@pytest.mark.parametrize("case", CASES)
def test_flags_expected_item_and_changed_slots(verdicts, case):
    row, (_, item_id, changed_slots) = verdicts[case], CASES[case]
    assert (row.contaminated, row.item_id, row.changed_slots) == (
        item_id is not None,
        item_id,
        changed_slots,
    )


def test_substituted_values_have_full_coverage_and_short_items_are_reported(verdicts):
    assert {
        verdicts[case].coverage for case in ("inner capitals", "longer values")
    } == {1}
    short_item_ids = {
        case: row.short_item_id for case, row in verdicts.items() if row.short_item_id
    }
    assert short_item_ids == {
        "no evidence": 4,
        "a quoted title": 7,
        "a quoted question": 7,
    }


def reference_match(item, text):
    """Yield a match's (matched, changed) word counts by brute force over all windows and offsets."""

    def mask_word(word):
        return "<number>" if word.isdigit() else "<name>" if word.istitle() else word

    covered, unchanged = set(), set()
    for offset in range(-len(item), len(text)):
        overlap = range(max(-offset, 0), min(len(item), len(text) - offset))
        pairs = {n: (item[n], text[n + offset]) for n in overlap}
        windows = [range(n, n + 8) for n in pairs if n + 7 in pairs]
        exact_positions = {
            n
            for window in windows
            if all(len(set(pairs[n])) == 1 for n in window)
            for n in window
        }
        candidate_windows = [
            window for window in windows if sum(item[n].islower() for n in window) >= 2
        ]
        template_matches = [
            window
            for window in candidate_windows
            if all(len({*map(mask_word, pairs[n])}) == 1 for n in window)
        ]
        positions = exact_positions.union(*template_matches)
        slots = [pairs[n] for n in positions if not item[n].islower()]
        if len(slots) - len(set(slots)) < 0.8 * (len(slots) - len(dict(slots))):
            positions = exact_positions
        covered |= positions
        unchanged |= {n for n in positions if len(set(pairs[n])) == 1}
    is_long_enough = 2 * len(covered) >= len(item) or len(unchanged) >= 13
    if is_long_enough and 2 * len(unchanged) > len(covered):
        yield len(covered), len(covered - unchanged)


def test_matches_agree_with_brute_force_alignment(spark):
    rng = random.Random(5)
    value_groups = [["Ana", "Bo", "Cy"], ["1", "2", "3"]]

    def generate_passage(length):
        slots = (rng.choice(rng.choice(value_groups)) for _ in range(length))
        return [
            word
            for slot in slots
            for word in (*rng.choices(["ka", "mi", "to"], k=2), slot)
        ]

    def perturb_item(item):
        mapping = {old: rng.choice(group) for group in value_groups for old in group}
        words = [
            mapping.get(word, word) if rng.random() < 0.9 else word for word in item
        ]
        return [
            x for x in words[rng.randrange(12) :] if x in mapping or rng.random() > 0.02
        ]

    items = [generate_passage(rng.randint(4, 10)) for _ in range(8)]
    texts = [
        [*generate_passage(2), "ru", *perturb_item(item), *generate_passage(2)]
        for item in items * 15
    ]
    expected = [
        (doc_id, item_id, *word_counts)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for word_counts in reference_match(item, text)
    ]
    docs, items = create_numbered_docs(spark, map(", ".join, texts)), list(
        map(" ".join, items)
    )
    matches = find_benchmark_matches(docs, benchmark(spark, items)).drop(
        "coverage", "contaminates"
    )
    assert 30 < len(expected) < 110
    assert_same_rows(collect_rows(matches), expected)


def test_numbers_names_and_units_become_typed_placeholders(spark):
    text = lit("Two days later, Zoë paid $1,200.50 for 3 kg of DNA per day")
    (template,) = spark.range(1).select(build_template(tokenize_words(text))).first()
    assert " ".join(template) == (
        "<number> <unit> later <name> paid <unit> <number> for <number> <unit> of dna per day"
    )


@pytest.mark.usefixtures("cluster_like")
def test_edge_case_rows_are_filtered_by_text_regardless_of_id(spark):
    contaminated_rows = [
        doc(9, QUESTION),
        doc(9, QUESTION),
        doc(None, QUESTION),
        doc(7, LONG_TEXT + QUESTION),
    ]
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS + contaminated_rows))
    items = benchmark(spark, BENCHMARK_ITEMS)
    items = items.withColumns({"item_id": lit(None).cast("long"), "words": lit(1)})
    clean = drop_contaminated(docs, items.union(items))
    expected = [tuple(row.values()) for row in EDGE_CASE_ROWS]
    assert_same_rows(collect_rows(clean.select(*DOCUMENTS.columns)), expected)
    assert_extra_columns_preserved(clean)


def test_lists_all_matching_items_and_breaks_ties_by_highest_item_id(spark):
    docs = with_colliding_columns(
        create_numbered_docs(spark, [f"{QUESTION} {SHORT_ITEM}"])
    )
    items = benchmark(spark, [QUESTION, SHORT_ITEM, QUESTION])
    matches = find_benchmark_matches(docs, items).select(
        "item_id", "coverage", "matched_words"
    )
    assert sorted(collect_rows(matches)) == [(0, 1.0, 22), (1, 1.0, 6), (2, 1.0, 22)]
    assert flag_contamination(docs, items).first().item_id == 2


def test_common_phrase_does_not_cause_join_explosion(spark):
    # Aligning every document with every item would produce half a billion rows.
    phrase = "answer the following question and show your work step by step"
    items = [f"{phrase} {generate_text(seed, 30)}" for seed in range(2000)]
    texts = [f"{'note ' * (number % 9)}{phrase}" for number in range(8000)] + [items[7]]
    flagged = flag_contamination(
        create_numbered_docs(spark, texts), benchmark(spark, items)
    )
    assert collect_rows(flagged.filter("contaminated").select("doc_id", "item_id")) == [
        (8000, 7)
    ]


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            create_numbered_docs(spark, [QUESTION, None]), benchmark(spark, [])
        ).count()
        == 2
    )


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    def read_normalized_texts(table):
        words = concat_ws(" ", regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0))
        return collect_rows(
            table.read(spark, sample_dir).select(next(iter(table.columns)), words)
        )

    items = [text for _, text in read_normalized_texts(BENCHMARK)]
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts(DOCUMENTS)
    ]
    flagged = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(collect_rows(flagged), expected)
