"""Removing boilerplate: lines whose template recurs across documents. Built-in functions only.

Templates come from a parse tree of fixed depth, as in He et al., "Drain: An Online Log Parsing
Approach with Fixed Depth Tree" (2017):

1. The numeric part of each token becomes a wildcard, as in "worker-<*> took <*>ms".
2. A line's token count and leading tokens lead to its leaf.
3. In the leaf, it joins a founder if enough of their tokens are equal, place by place.
4. The places where the lines of one founder differ become wildcards too.

That parser takes lines one by one and lets the first be the founder. Here the result depends on no
order, and no leaf is gathered in one task. A line's tokens are ranked by how many documents have
them at that place in the leaf. The rarest one that would still have to be constant names the
founder: the most typical line that holds it.

A template never spans two leaves. So a line first travels as two hashes, and is parsed unless its
leaf has too few lines for any template to recur.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cadencia.functions.columns import bind_once
from cadencia.llm.bloom import build_bloom_filter, apply_bloom_filter
from cadencia.llm.frames import (
    materialize_lookup,
    document_key,
    materialize,
    join_document_results,
)
from cadencia.operators.joins import lookup_join

WILDCARD = "<*>"

# From a token's first digit to its last, which takes in dates and addresses, or a hexadecimal id.
NUMERIC_FIELD_PATTERN = r"(?:(?<!\w)[a-fA-F]++)?[0-9](?:[!-~]*[0-9])?(?:[a-fA-F]++\b)?"


@dataclass(frozen=True)
class TemplateTree:
    """The tree's depth in `leading_tokens`, and what makes a template.

    A line joins a founder if the share `similarity` of its tokens is equal, and at least
    `min_constants` of them unless it has fewer. A template recurs if it is found in
    `min_documents` documents. A line that would be left without a letter, such as a row of a
    table of numbers, has no variable fields and recurs only word for word.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_constants: int = 3
    min_documents: int = 5


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Each recurring `template`, with `<*>` for its variable fields, and its `documents`."""
    lines, templates = _parse_templates(docs, tree)
    texts = templates.select("template_id", "template").distinct()
    return (
        _filter_recurring(lines, tree)
        .join(texts, "template_id")
        .select("template", "documents")
    )


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """Remove the lines of recurring templates from each `text`, and add their `dropped_lines`.

    Lines end at a line feed and are numbered from 0. With `keep_first`, a template's first line in
    the document with the smallest id stays, so that a much-copied text survives once.

    Every row is returned, so an empty table gives none. Blank lines stay, a null text stays null,
    and a text that loses all its lines is empty. Null ids sort first. Repeated rows are one
    document and change alike. Texts and lines of any length are read whole.
    """
    lines, _ = _parse_templates(docs, tree)
    dropped = lookup_join(lines, _filter_recurring(lines, tree), ["template_id"])
    if keep_first:
        dropped = dropped.filter(struct("doc", "line_no") != col("first"))
    findings = dropped.groupBy("doc").agg(
        sort_array(collect_set("line_no")).alias("line_nos")
    )

    def cleaned(found: Column) -> dict[str, Column]:
        shorter = bind_once(
            split("text", "\n"), lambda lines: _remove_lines(lines, found["line_nos"])
        )
        return {
            "text": when(found.isNull(), col("text")).otherwise(shorter),
            "dropped_lines": coalesce(found["line_nos"], array()),
        }

    return join_document_results(docs, findings, cleaned)


def _remove_lines(lines: Column, line_nos: Column) -> Column:
    kept = array_except(sequence(lit(0), size(lines) - 1), line_nos)
    return array_join(transform(kept, lambda line_no: lines[line_no]), "\n")


def _tokenize_line(line: Column) -> Column:
    def if_lettered(masked: Column) -> Column:
        return when(masked.rlike(r"\p{L}"), masked).otherwise(line)

    masked = bind_once(
        regexp_replace(line, NUMERIC_FIELD_PATTERN, WILDCARD), if_lettered
    )
    masked = when(line.rlike("[0-9]"), masked).otherwise(line)
    return regexp_extract_all(masked, lit(r"\S+"), 0)


def _filter_recurring(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    return _count_occurrences(lines, "template_id").filter(
        col("documents") >= tree.min_documents
    )


def _count_occurrences(lines: DataFrame, key: str) -> DataFrame:
    """For each key, the number of `documents` with such a line, and the `first` of those lines."""
    return (
        lines.groupBy(key, "doc")
        .agg(F.min("line_no").alias("line_no"))
        .groupBy(key)
        .agg(
            count("*").alias("documents"),
            F.min(struct("doc", "line_no")).alias("first"),
        )
    )


def _parse_templates(
    docs: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame]:
    """The `template_id` of every line that could recur, and the `template` of each id."""
    lines = _find_candidate_lines(docs, tree)
    templates = materialize(
        _assign_templates(_get_distinct_lines(docs, lines), tree), "templates"
    )
    ids = templates.select("wording", "template_id")
    parsed = lookup_join(lines, ids, ["wording"]).select(
        "doc", "line_no", "template_id"
    )
    return materialize(parsed, "parsed-lines"), templates


def _leaf_key(tree: TemplateTree) -> Column:
    return xxhash64(size("tokens"), F.slice("tokens", 1, tree.leading_tokens))


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select(document_key().alias("doc"), "text")
    return keyed.select("doc", posexplode(split("text", "\n")).alias("line_no", "line"))


def _find_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """The `doc`, `line_no` and hashed `wording` of each line whose leaf has enough to recur."""
    lines = materialize(
        _explode_lines(docs)
        .filter(col("line").rlike(r"\S"))
        .withColumn("tokens", _tokenize_line(col("line")))
        .withColumns({"wording": xxhash64("tokens"), "leaf": _leaf_key(tree)})
        .drop("line", "tokens"),
        "lines",
    )
    busy = lines.groupBy("leaf").count().filter(col("count") >= tree.min_documents)
    found = lookup_join(lines, materialize_lookup(busy.drop("count")), ["leaf"], "semi")
    return materialize(found.drop("leaf"), "busy-lines")


def _get_distinct_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per distinct line, with the `tokens` read from the first document that has it.

    The texts are scanned again instead of joined. Whatever else passes the filter on that way is
    either the same wording once more, or one that the last join drops.
    """
    counts = materialize(_count_occurrences(lines, "wording"), "wording-counts")
    wanted = build_bloom_filter(counts, xxhash64("first.doc", "first.line_no"))
    return materialize(
        apply_bloom_filter(wanted, _explode_lines(docs), xxhash64("doc", "line_no"))
        .select(_tokenize_line(col("line")).alias("tokens"))
        .withColumn("wording", xxhash64("tokens"))
        .dropDuplicates(["wording"])
        .join(counts.drop("first"), "wording"),
        "wordings",
    )


def _assign_templates(wordings: DataFrame, tree: TemplateTree) -> DataFrame:
    """The `template` and `template_id` of every `wording`.

    Most wordings are prose that is compared with no other. Each of those is its own template, so
    its tokens need not go through the joins.
    """
    pairs = materialize(_find_representatives(wordings, tree), "founders")
    paired = pairs.select(explode(array("wording", "founder")).alias("wording"))
    paired = materialize_lookup(paired.distinct())
    compared = materialize(
        wordings.join(paired, "wording", "semi"), "compared-wordings"
    )
    return (
        wordings.join(paired, "wording", "anti")
        .select("wording", array_join("tokens", " ").alias("template"))
        .unionByName(_build_shared_templates(compared, pairs, tree))
        .withColumn("template_id", xxhash64("template"))
    )


def _build_shared_templates(
    wordings: DataFrame, pairs: DataFrame, tree: TemplateTree
) -> DataFrame:
    """The `template` of each `wording`, once it is compared with its `founder` in `pairs`."""
    founders = wordings.selectExpr("wording AS founder", "tokens AS founder_tokens")
    differing = F.filter(
        sequence(lit(0), size("tokens") - 1),
        lambda place: col("tokens")[place] != col("founder_tokens")[place],
    )
    followers = materialize(
        lookup_join(wordings.join(pairs, "wording"), founders, ["founder"])
        .withColumn("fields", differing)
        .filter(
            size("tokens") - size("fields") >= _required_constant_tokens("tokens", tree)
        )
        .select("wording", "founder", "fields"),
        "followers",
    )
    fields = (
        followers.select("founder", explode("fields").alias("place"))
        .groupBy("founder")
        .agg(collect_set("place").alias("fields"))
    )
    tokens = transform(
        "founder_tokens",
        lambda token, place: when(array_contains("fields", place), WILDCARD).otherwise(
            token
        ),
    )
    templates = founders.join(fields, "founder", "left").select(
        "founder", array_join(tokens, " ").alias("template")
    )
    members = wordings.join(followers, "wording", "left").select(
        "wording", coalesce("founder", "wording").alias("founder")
    )
    return lookup_join(members, templates, ["founder"]).select("wording", "template")


def _required_constant_tokens(tokens: str, tree: TemplateTree) -> Column:
    """How many of a line's tokens must be constant."""
    share = ceil(size(tokens) * tree.similarity - 1e-9).cast("int")
    needed = greatest(share, lit(max(tree.min_constants, 1)))
    return least(when(array_join(tokens, "").rlike(r"\p{L}"), needed), size(tokens))


def _find_representatives(wordings: DataFrame, tree: TemplateTree) -> DataFrame:
    """The `founder` that each `wording` is to be compared with, unless it is its own.

    A cell is a token at one place of one leaf. A line is the more typical, the more documents
    have its deciding cell, and after that the more have the line itself.

    Cells that a wording shares with no other would rank last in it, so they need no ranking. If
    one of them would decide, the wording is too unlike all others to follow or to found any.
    """
    own = ["wording", "documents", "needed"]
    cells = (
        wordings.withColumns(
            {
                "leaf": _leaf_key(tree),
                "needed": _required_constant_tokens("tokens", tree),
            }
        )
        .select("*", posexplode("tokens").alias("place", "token"))
        .select(*own, xxhash64("leaf", "place", "token").alias("cell"))
    )
    shared = (
        cells.groupBy("cell")
        .agg(F.sum("documents").alias("support"), count("*").alias("wordings"))
        .filter(col("wordings") > 1)
        .drop("wordings")
    )
    commonest_first = sort_array(collect_list(struct("support", "cell")), asc=False)
    ranked = materialize(
        lookup_join(cells, materialize_lookup(shared), ["cell"])
        .groupBy(*own)
        .agg(commonest_first.alias("cells"))
        .filter(size("cells") >= col("needed"))
        .withColumn("deciding", element_at("cells", col("needed"))),
        "ranked-cells",
    )
    standing = struct("deciding.support", "documents", "wording").alias("standing")
    holders = (
        ranked.select(standing, explode("cells.cell").alias("cell"))
        .groupBy("cell")
        .agg(F.max("standing")["wording"].alias("founder"))
    )
    chosen = lookup_join(ranked.select("wording", "deciding.cell"), holders, ["cell"])
    return chosen.filter("founder != wording").drop("cell")
