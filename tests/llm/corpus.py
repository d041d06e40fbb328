"""Small test corpora of synthetic text generated from syllables."""

import random
from collections.abc import Iterable
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cadencia.llm.tables import BENCHMARK, DOCUMENTS
from cadencia.llm.tokenizer import resolve_vocabulary_path
from tests.support import create_arrow_table

SYLLABLES = {
    "ka": "ka ki ku ta te to mi mo na ni ra ru".split(),
    "sch": "sch ung ein ber lich keit ver ach ü ß".split(),
    "ру": "ко ни ст ов ен ра по ли же ть".split(),
}

# Output and temporary column names used by the operators, plus some that need special quoting.
COLLIDING_COLUMNS = """
    doc key count score predicted held_out lang_pred fingerprint component_id first line line_no
    tokens words template place width row bits item item_id match contaminated dropped_lines group
    vector distance kept n_words shard virtual_slot position size rows pool piece start length ids
    label toxic quality _doc _found _record _model _model_0 _vector _lang _score _stays _strip
    _rows_before Offset a.b
""".split()


@cache
def _build_vocabulary(lang: str) -> tuple[list[str], list[float]]:
    rng = random.Random(lang)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(3000)
    ]
    return words, list(accumulate(1 / (rank + 10) for rank in range(len(words))))


def generate_text(seed: int, num_words: int = 60, lang: str = "ka") -> str:
    """Generate text with twelve words per sentence and three sentences per line."""
    vocabulary, cum_weights = _build_vocabulary(lang)
    words = random.Random(str(seed)).choices(
        vocabulary, cum_weights=cum_weights, k=num_words
    )
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def doc(
    doc_id: int | None, text: str | None, lang: str | None = "ka", source="web"
) -> dict:
    n_chars = None if text is None else len(text)
    return dict(zip(DOCUMENTS.columns, (doc_id, text, lang, source, n_chars)))


LONG_TEXT = generate_text(-1, 60_000)

EDGE_CASE_ROWS = [
    doc(1, None),
    doc(2, ""),
    doc(3, " \t\n\r\v\f "),
    doc(4, "12 + 34 = 46"),
    doc(5, "One"),
    doc(6, "ÉCOLE İ 💃 x y 漢字 \x00 <|endoftext|>"),
    doc(7, LONG_TEXT),
    doc(8, generate_text(-8), None, None),
    doc(9, generate_text(-9)),
    doc(9, generate_text(-9)),
    doc(9, generate_text(-10)),
    doc(10, generate_text(-9)),
    doc(-(2**63), generate_text(-11)),
    {**doc(2**63 - 1, generate_text(-12)), "n_chars": None},
    doc(None, generate_text(-13)),
    doc(None, None, None, None),
]


def documents(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(DOCUMENTS, rows), DOCUMENTS.ddl
    ).repartition(3)


def create_numbered_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, [doc(doc_id, text) for doc_id, text in enumerate(texts)])


def benchmark(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    columns = [pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string())]
    return spark.createDataFrame(
        pa.table(columns, list(BENCHMARK.columns)), BENCHMARK.ddl
    )


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit("extra").alias(name) for name in COLLIDING_COLUMNS])


def assert_extra_columns_preserved(
    result: DataFrame, replaced_cols: Iterable[str] = ()
) -> None:
    preserved_cols = [
        f"`{name}`" for name in COLLIDING_COLUMNS if name not in set(replaced_cols)
    ]
    assert {tuple(row) for row in result.select(*preserved_cols).collect()} == {
        ("extra",) * len(preserved_cols)
    }


def column(result: DataFrame, name: str) -> list:
    """Collect a column's values, sorted by `doc_id`."""
    return [row[name] for row in sorted(result.select("doc_id", name).collect())]


@cache
def tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(vocabulary))


def reference_token_ids(text: str | None, vocabulary: str) -> list[int]:
    """Encode the full text with the `tokenizers` library and append the end-of-text token id."""
    return [*tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids, 0]
