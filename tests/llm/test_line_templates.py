"""The log lines, user names and addresses in these tests are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cadencia.llm import queries
from cadencia.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_templates,
)
from cadencia.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    column,
    doc,
    documents,
    create_numbered_docs,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

NAMES = "ana bo cy di ed flo gus hal".split()
FOOTER = "All rights reserved"
INVITATION_TEMPLATE = "Class with <*> starts soon so <*> asks that you greet <*> and then thank <*> for it"


def test_variable_fields_become_wildcards(spark):
    def make_page(number, name):
        city = ["Lima", "Quito"][number % 2]
        lines = [
            f"Page {number} of 8 in this thread",
            f"Posted by {name} from {city} in the dance forum at 12:{number:02}",
            f"Posted by staff and closed for replies until {name} opens it",
            "Posted by " + generate_text(number, 9),
            f"We like {name}",
            f"{number}0 {number}1 {number}2",
            "Only four pages say this" * (number < 4),
            "One page repeats this\n" * 9 * (number == 0),
            f"  All\trights   reserved{' ' * number}",
        ]
        return "\n".join(lines)

    docs = create_numbered_docs(
        spark, [make_page(number, name) for number, name in enumerate(NAMES)]
    )
    assert sorted(collect_rows(find_recurring_templates(docs))) == [
        (FOOTER, 8),
        ("Page <*> of <*> in this thread", 8),
        ("Posted by <*> from <*> in the dance forum at <*>", 8),
        ("Posted by staff and closed for replies until <*> opens it", 8),
    ]


@pytest.mark.parametrize("names", [NAMES, ["ana"] * 4 + ["bo"]])
def test_detects_long_template_with_a_wildcard_in_every_quarter(spark, names):
    docs = create_numbered_docs(
        spark, [INVITATION_TEMPLATE.replace("<*>", name) for name in names]
    )
    assert collect_rows(find_recurring_templates(docs)) == [
        (INVITATION_TEMPLATE, len(names))
    ]
    assert column(drop_template_lines(docs), "text")[1:] == [""] * (len(names) - 1)


def test_lines_may_differ_from_cluster_representative_at_different_positions(spark):
    base_line = "Sign up today and get your first dance class free"
    replacements = [
        ("today and get", "now to have"),
        ("first dance class", "next salsa lesson"),
    ]
    docs = create_numbered_docs(
        spark, [base_line] * 3 + [base_line.replace(*pair) for pair in replacements]
    )
    assert collect_rows(find_recurring_templates(docs)) == [
        ("Sign up <*> <*> <*> your <*> <*> <*> free", 5)
    ]


def test_deduplicates_mostly_numeric_lines_but_keeps_numeric_only_lines(spark):
    def make_page_lines(n):
        return [
            f"2024-03-{n + 1:02} 12:00:{n:02} INFO worker-{n} took {7 * n}ms",
            f'192.0.2.{n} - - [{n}/Oct/2024:13:55:36 +0000] "GET /item/{n} HTTP/1.1" 200 {n}1',
            f"Updated 2024-01-{n:02} 10:{n:02}",
            f"第{n}页，共12页",
            f"Posted by {chr(ord('a') + n)}my today",
            f"commit {chr(ord('a') + n % 6)}3f{n}c",
            f"1 2 3 4 5 {n}",
        ]

    cleaned = drop_template_lines(
        create_numbered_docs(spark, ["\n".join(make_page_lines(n)) for n in range(12)])
    )
    assert column(cleaned, "text") == [
        "\n".join(make_page_lines(0)),
        *(make_page_lines(n)[-1] for n in range(1, 12)),
    ]


def test_templates_match_sequential_reference_parser(spark):
    rng = random.Random(4)

    def generate_word(_match=None):
        return "".join(rng.choices("ghijklmnopqrstuvw", k=7))

    def generate_pattern(length):
        fields = dict(zip(rng.sample(range(2, length), 2), ["NAME", "id=NUMBER"]))
        return " ".join(
            fields.get(n, generate_word() if n > 1 else "log") for n in range(length)
        )

    def fill_placeholders(line):
        return re.sub("NAME", generate_word, line).replace(
            "NUMBER", str(rng.randrange(999))
        )

    patterns = [generate_pattern(rng.randint(5, 9)) for _ in range(40)]
    pages = [
        [fill_placeholders(line) for line in rng.choices(patterns, k=4)]
        for _ in range(50)
    ]
    leaves = defaultdict(list)
    for doc_id, line in (
        (doc_id, line) for doc_id, page in enumerate(pages) for line in page
    ):
        tokens = re.sub("[0-9]+", "<*>", line).split()
        clusters = leaves[len(tokens), tokens[0], tokens[1]]
        for template, doc_ids in clusters:
            if sum(a == b for a, b in zip(template, tokens)) >= 0.7 * len(tokens):
                template[:] = [a if a == b else "<*>" for a, b in zip(template, tokens)]
                doc_ids.add(doc_id)
                break
        else:
            clusters.append((tokens, {doc_id}))
    all_templates = [
        (" ".join(x), len(doc_ids))
        for clusters in leaves.values()
        for x, doc_ids in clusters
    ]
    expected = [template for template in all_templates if template[1] >= 5]
    assert 5 < len(expected) < len(all_templates)
    assert_same_rows(
        collect_rows(
            find_recurring_templates(create_numbered_docs(spark, map("\n".join, pages)))
        ),
        expected,
    )


def test_lines_are_grouped_by_token_count_and_leading_tokens(spark):
    docs = create_numbered_docs(
        spark, [f"{name} has joined the evening class" for name in NAMES]
    )
    assert find_recurring_templates(docs).isEmpty()
    templates = find_recurring_templates(docs, TemplateTree(leading_tokens=0))
    assert collect_rows(templates) == [("<*> has joined the evening class", 8)]


@pytest.mark.parametrize("keep_first", [True, False])
def test_drops_only_recurring_lines(spark, keep_first):
    def make_log_line(name):
        return f"Session opened for user {name} from 192.0.2.{len(name)}"

    texts = [
        f"{make_log_line(name)}\n{generate_text(n)}\n\n{make_log_line('root')}"
        for n, name in enumerate(NAMES)
    ]
    cleaned = drop_template_lines(
        create_numbered_docs(spark, texts), keep_first=keep_first
    )
    expected = [f"{generate_text(n)}\n" for n in range(len(NAMES))]
    expected[0] = f"{make_log_line('ana')}\n" * keep_first + expected[0]
    assert column(cleaned, "text") == expected
    assert column(cleaned, "dropped_lines")[1] == [0, 4]


@pytest.mark.usefixtures("cluster_like")
def test_preserves_edge_case_rows_and_deduplicates_high_frequency_line(spark):
    long_line = LONG_TEXT.replace("\n", " ")
    first_footer_row = doc(None, FOOTER)
    duplicate_rows = [doc(30, "said by one repeated row")] * 9
    unchanged = [*EDGE_CASE_ROWS, first_footer_row, *duplicate_rows]
    changed = [
        (7, long_line),
        (9, "same id"),
        (9, "same id"),
        *((n, "") for n in range(100, 900)),
    ]
    rows = unchanged + [
        doc(doc_id, f"{text}\n{FOOTER}".lstrip()) for doc_id, text in changed
    ]
    cleaned = drop_template_lines(with_colliding_columns(documents(spark, rows)))
    expected = [(row["doc_id"], row["text"]) for row in unchanged] + changed
    assert_same_rows(collect_rows(cleaned.select("doc_id", "text")), expected)
    assert_extra_columns_preserved(cleaned, ["dropped_lines"])


def test_query_deduplicates_frequent_lines_and_keeps_nearly_all_rare_lines(
    spark, sample_dir
):
    def count_documents_per_line(docs):
        texts = collect_rows(docs.select("text"))
        return Counter(
            line for (text,) in texts for line in set(text.split("\n")) if line.strip()
        )

    before = count_documents_per_line(DOCUMENTS.read(spark, sample_dir))
    after = count_documents_per_line(queries.line_dedup(spark, sample_dir))
    assert max(after[line] for line, count in before.items() if count >= 5) == 1
    rare_lines = [line for line, count in before.items() if count < 5]
    assert sum(after[line] == before[line] for line in rare_lines) >= 0.99 * len(
        rare_lines
    )
    assert after <= before
