"""Finding benchmark items in documents, also with other numbers, names or units in them.

Both sides are reduced to templates, in which such words are typed placeholders, and joined on the
hashes of template windows. Windows that match at one distance form an alignment. Its changed
windows count if its slots are filled consistently: where the item repeats a value, the document
repeats one too. Only built-in functions are used.

The corpus is read once, and its windows pass a Bloom filter of the benchmark's, whose size is
fixed. Only the few that pass are shuffled. The windows that a document shares with the benchmark
are its excerpt, and each distinct excerpt is aligned once. A stock phrase that many documents and
many items hold thus does not pair them all.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    initcap,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from cadencia.functions.columns import unique_column_name, alias_columns
from cadencia.llm.bloom import build_bloom_filter, apply_bloom_filter
from cadencia.llm.frames import document_key, materialize, join_document_results
from cadencia.operators.joins import lookup_join

# Kana and ideographs are written without spaces, so each character counts as one word.
CJK_RANGE = r"\x{3040}-\x{9FFF}"
UNIT_SYMBOL_PATTERN = r"[%°\p{Sc}]"
LETTERS_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{CJK_RANGE}]]++"
DIGITS_PATTERN = r"[0-9]++(?:[.,][0-9]++)*+"
WORD_PATTERN = (
    rf"{LETTERS_PATTERN}|{DIGITS_PATTERN}|[{CJK_RANGE}\p{{N}}]|{UNIT_SYMBOL_PATTERN}"
)

# Matches one word of a name, e.g. Ana, McKay, O'Neil.
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{Lu}\p{Ll}\p{M}]*+"

# English number words, and the units that can follow a number, in singular form.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
""".split()
SCALE_WORDS = "hundred thousand million billion".split()
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile mph mg g kg gram kilogram ton tonne ounce oz pound lb
    ml l liter litre cup pint gallon ms s sec second min minute h hr hour day week month year
    cent dollar euro percent degree
""".split()


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for flagging a document as contaminated.

    Windows have `window` words, and shorter items must match in full. Items with fewer than
    `shortest_item` words must match verbatim and never mark a document as contaminated. An
    alignment must preserve at least the fraction `consistency` of the item's repeated slot values;
    otherwise only its verbatim windows count.

    Combined, an item's alignments must cover the fraction `coverage` of its words, or contain
    `long_match` unchanged words. In both cases, most of the covered words must be unchanged.
    """

    window: int = 8
    shortest_item: int = 5
    consistency: float = 0.8
    coverage: float = 0.5
    long_match: int = 13


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per matching (`doc_id`, `item_id`) pair, with a `contaminates` flag."""
    doc_excerpts, matches = _find_matches(docs, benchmark, rules)
    return lookup_join(doc_excerpts, matches, ["excerpt"]).select(
        "doc.doc_id", "match.*"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add a `contaminated` flag by checking each full text against `benchmark` (`item_id`, `text`).

    Also adds `item_id`, `coverage`, `matched_words` and `changed_slots` for the item with the
    highest coverage, breaking ties by highest id. Clean documents get null, 0, 0 and 0.
    `short_item_id` is the highest id among matched items too short to count as contamination.

    Matching ignores case, punctuation and whitespace. Null texts, empty texts and empty tables on
    either side produce no matches. Null ids and duplicate rows are evaluated like any others.
    """

    def build_result_columns(result: Column) -> dict[str, Column]:
        metrics = ("coverage", "matched_words", "changed_slots")
        return {
            "contaminated": result["match"].isNotNull(),
            "item_id": result["match"]["item_id"],
            **{name: coalesce(result["match"][name], lit(0)) for name in metrics},
            "short_item_id": result["short_item_id"],
        }

    return join_document_results(
        docs, _find_best_matches(docs, benchmark, rules), build_result_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the rest unchanged."""
    clean_col = unique_column_name(docs, "_clean")
    contaminated = (
        _find_best_matches(docs, benchmark, rules)
        .filter("match IS NOT NULL")
        .select("doc")
    )
    flagged = join_document_results(
        docs, contaminated, lambda result: {clean_col: result.isNull()}
    )
    return flagged.filter(clean_col).drop(clean_col)


def tokenize_words(text: Column) -> Column:
    """Tokenize text into words, numbers and unit symbols, preserving their original form.

    A name of up to three words, such as "Mary Ann", is a single token, as is a number such as
    "twenty-five" or "3 million", so that each fills a single slot.
    """
    number = _build_alternation(NUMBER_WORDS + SCALE_WORDS)
    scale = _build_alternation(SCALE_WORDS)
    continuation = rf"(?:(?<=hundred|thousand) and)?[ -]{number}\b"
    compound_number = (
        rf"(?i:{number}(?:{continuation}){{1,20}}+|{DIGITS_PATTERN} {scale}\b)"
    )
    full_name = rf"{NAME}(?:[ -]{NAME}){{0,2}}+(?![ -]{NAME})"
    return regexp_extract_all(
        text, lit(rf"(?! )(?:{compound_number}|{full_name}|{WORD_PATTERN})"), 0
    )


def build_template(words: Column) -> Column:
    """Lowercase an array of words and substitute `<number>`, `<unit>` and `<name>` placeholders.

    Any capitalised word other than a number can be a name, even at the start of a sentence.
    """
    number = _build_alternation(NUMBER_WORDS + SCALE_WORDS)
    units = _build_alternation(UNIT_WORDS)
    name_pattern = rf"\t(?=\p{{Lu}})(?!(?i:{number})(?![^\t -])){NAME}[^\t]*+"
    text = concat(lit("\t"), array_join(words, "\t"))
    text = lower(regexp_replace(text, name_pattern, "\t<name>"))
    text = regexp_replace(
        text, rf"\t(?:[0-9]|{number}(?![^\t -]))[^\t]*+", "\t<number>"
    )
    unit_pattern = rf"\t(?:{UNIT_SYMBOL_PATTERN}|(?<=<number>\t){units}s?)(?![^\t])"
    return split(substr(regexp_replace(text, unit_pattern, "\t<unit>"), lit(2)), "\t")


def _build_alternation(words: Sequence[str]) -> str:
    """Build a regex alternation of `words`, grouped by first letter to reduce backtracking."""
    initials = dict.fromkeys(word[0] for word in words)
    groups = [f"{c}(?:{'|'.join(w[1:] for w in words if w[0] == c)})" for c in initials]
    return f"(?:{'|'.join(groups)})"


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    doc_excerpts, matches = _find_matches(docs, benchmark, rules)
    contaminates = col("match.contaminates")
    best_matches = matches.groupBy("excerpt").agg(
        F.max(when(contaminates, col("match"))).alias("match"),
        F.max(when(~contaminates, col("match.item_id"))).alias("short_item_id"),
    )
    return lookup_join(doc_excerpts, best_matches, ["excerpt"]).drop("excerpt")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from `doc` to `excerpt` hash, and every `match` for each excerpt."""
    index = _build_benchmark_index(benchmark, rules)
    excerpts = materialize(
        _build_excerpts(_find_shared_windows(docs, index, rules)), "excerpts"
    )
    aligned = lookup_join(
        excerpts.drop("doc").distinct().select("excerpt", inline("windows")),
        index.select("key", "item", "place", "template", "words"),
        ["key"],
    )
    return excerpts.drop("windows"), _score_matches(aligned, rules)


def _find_shared_windows(
    docs: DataFrame, index: DataFrame, rules: MatchRules
) -> DataFrame:
    widths = sorted(row.width for row in index.select("width").distinct().collect())
    bloom = build_bloom_filter(
        index.select(explode(array(_template_hash(), "key"))), col("col")
    )
    windows = _explode_windows(
        docs.select(
            document_key().alias("doc"), tokenize_words(col("text")).alias("words")
        ),
        explode(lit(widths).cast("array<int>")),
    )
    # Filter on the template hash first: it is cheaper than the join key and drops nearly all rows.
    candidates = apply_bloom_filter(
        bloom,
        _with_join_key(apply_bloom_filter(bloom, windows, _template_hash()), rules),
        col("key"),
    )
    return lookup_join(candidates, index.select("key").distinct(), ["key"], "left_semi")


def _build_excerpts(shared_windows: DataFrame) -> DataFrame:
    """Collect each document's shared `windows`, with positions relative to the first one.

    The size of the array is bounded by the document's length.
    """
    window = struct(
        *alias_columns({"doc_place": "place", "key": "key", "doc_words": "words"})
    )

    def rebase_position(element: Column) -> Column:
        return element.withField("doc_place", element["doc_place"] - col("first"))

    return (
        shared_windows.groupBy("doc")
        .agg(
            sort_array(collect_set(window)).alias("windows"),
            F.min("place").alias("first"),
        )
        .select("doc", transform("windows", rebase_position).alias("windows"))
        .withColumn("excerpt", xxhash64("windows"))
    )


def _build_benchmark_index(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build an index of the sliding windows of every benchmark item.

    Case affects name detection, so each item is also indexed in lowercase and title case.
    Punctuation affects which words merge into one name or number, so each item is also indexed
    with single-word tokens.
    """
    tokens = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    merged = [tokenize_words(case_fn("text")) for case_fn in (col, lower, initcap)]
    unmerged = [tokens, *(transform(tokens, case_fn) for case_fn in (lower, initcap))]
    is_long = size(tokens) >= max(rules.shortest_item, 2)
    length = size("words")
    metadata = {
        "item_id": "item_id",
        "hash": xxhash64("text"),
        "is_long": is_long,
        "length": length,
    }
    items = (
        benchmark.select(
            "item_id", "text", explode(array(*merged, *unmerged)).alias("words")
        )
        .filter(length > 0)
        .select(struct(*alias_columns(metadata)).alias("item"), "words")
    )
    windows = _explode_windows(items.distinct(), least(length, lit(rules.window)))
    return materialize(_with_join_key(windows, rules).distinct(), "benchmark-windows")


def _explode_windows(texts: DataFrame, width: Column) -> DataFrame:
    """Return one row per window, with its start position (`place`), `template` and `words`."""
    last_start = size("words") - col("width") + 1
    slices = {
        name: F.slice(name, col("place"), col("width"))
        for name in ("template", "words")
    }
    return (
        texts.withColumn("template", build_template(col("words")))
        .withColumn("width", width)
        .withColumn(
            "place", explode(when(last_start > 0, sequence(lit(1), last_start)))
        )
        .withColumns(slices)
    )


def _template_hash() -> Column:
    return xxhash64("template")


def _with_join_key(windows: DataFrame, rules: MatchRules) -> DataFrame:
    """Lowercase the words and add the join `key`.

    A template that is nearly all placeholders would match any table of numbers or list of names,
    so these windows must match verbatim, as must very short ones.
    """
    literal_count = size(F.filter("template", lambda word: ~word.startswith("<")))
    is_selective = (literal_count >= 2) & (col("width") >= rules.shortest_item)
    join_key = when(is_selective, _template_hash()).otherwise(xxhash64("words"))
    return windows.withColumn("words", transform("words", lower)).withColumn(
        "key", join_key
    )


def _score_matches(aligned: DataFrame, rules: MatchRules) -> DataFrame:
    """Aggregate matching window pairs into one `match` per excerpt and item that meets `rules`."""
    word_pairs = arrays_zip(
        *alias_columns({"kind": "template", "was": "words", "now": "doc_words"})
    )
    words = aligned.select(
        "excerpt",
        "item",
        "place",
        (col("doc_place") - col("place")).alias("distance"),
        (col("words") == col("doc_words")).alias("verbatim"),
        posexplode(word_pairs).alias("step", "pair"),
    ).selectExpr(
        "excerpt", "item", "distance", "verbatim", "place + step AS place", "pair.*"
    )

    def count_distinct_in_slots(*cols: Column | str) -> Column:
        return size(collect_set(when(col("kind").startswith("<"), struct(*cols))))

    # Normalize slot values so that singular and plural units are equal, as are "If Ana" and "Ana".
    normalize_sql = """CASE kind WHEN '<unit>' THEN trim(TRAILING 's' FROM {0})
        WHEN '<name>' THEN substring_index({0}, ' ', -1) ELSE {0} END"""
    item_value, doc_value = (
        expr(normalize_sql.format(side)) for side in ("was", "now")
    )
    repeats = count_distinct_in_slots("place") - count_distinct_in_slots(item_value)
    preserved_repeats = count_distinct_in_slots("place") - count_distinct_in_slots(
        item_value, doc_value
    )
    # Every collected set is bounded by the length of one benchmark item.
    alignments = words.groupBy("excerpt", "item", "distance").agg(
        (preserved_repeats >= rules.consistency * repeats - 1e-9).alias("consistent"),
        collect_set(expr("struct(place, was = now AS same, verbatim)")).alias("places"),
    )
    coverage = col("matched") / col("item.length")
    match = struct(
        coverage.alias("coverage"),
        col("item.item_id"),
        col("matched").alias("matched_words"),
        (col("matched") - col("unchanged")).alias("changed_slots"),
        col("item.is_long").alias("contaminates"),
    )
    return (
        alignments.select("excerpt", "item", "consistent", inline("places"))
        .filter("consistent OR verbatim")
        .groupBy("excerpt", "item")
        .agg(
            size(collect_set("place")).alias("matched"),
            size(collect_set(when(col("same"), col("place")))).alias("unchanged"),
        )
        .filter((coverage >= rules.coverage) | (col("unchanged") >= rules.long_match))
        .filter("2 * unchanged > matched")
        .groupBy("excerpt", "item.item_id", "item.hash")
        .agg(F.max(match).alias("match"))
        .select("excerpt", "match")
    )
