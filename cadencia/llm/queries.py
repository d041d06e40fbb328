"""Queries that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, lower, lpad, size

from cadencia.llm.batches import configure_python_workers
from cadencia.llm.character_model import fit_character_model
from cadencia.llm.collocations import mine_collocations
from cadencia.llm.decontamination import flag_contamination
from cadencia.llm.frames import materialize
from cadencia.llm.language import fit_language_profiles, identify_language
from cadencia.llm.line_templates import drop_template_lines
from cadencia.llm.main_text import extract_main_text
from cadencia.llm.outliers import apply_quality_rules, fit_robust_models
from cadencia.llm.packing import pack_documents
from cadencia.llm.quality import fit_quality_model, score_quality
from cadencia.llm.sharding import record_size_bytes, update_slot_map, write_shards
from cadencia.llm.simhash import find_near_duplicate_groups
from cadencia.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from cadencia.llm.text_statistics import with_text_statistics
from cadencia.llm.token_files import read_token_files, write_token_files
from cadencia.llm.tokenizer import Encoding, resolve_vocabulary_path
from cadencia.llm.toxicity import fit_toxicity_model, score_toxicity
from cadencia.session import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def token_files(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as binary token files and return each document's offset and checksum."""
    output_dir = output or new_scratch_path(spark, "token-files")
    encoding = Encoding(resolve_vocabulary_path(BYTE_VOCABULARY))
    write_token_files(_read_documents(spark, sf_dir), output_dir, encoding)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_shards(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as eight balanced shards and return each document's shard and position."""
    output_dir = output or new_scratch_path(spark, "shards")
    docs = _read_documents(spark, sf_dir)
    slot_map = update_slot_map(docs, f"{output_dir}/map", shards=8)
    return write_shards(docs, slot_map, f"{output_dir}/documents").select(
        "doc_id",
        record_size_bytes().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that pass the base rules and are not outliers for their language and source."""
    statistics = _materialize_statistics(spark, sf_dir)
    return apply_quality_rules(statistics, fit_robust_models(statistics)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, sf_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on four fifths of the corpus."""
    docs = _read_documents(spark, sf_dir).withColumn("held_out", _fold_index(5) == 0)
    profiles = fit_language_profiles(docs.filter("NOT held_out"))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each piece's position and checksum."""
    encoding = Encoding(resolve_vocabulary_path(WORD_VOCABULARY))
    return pack_documents(_read_documents(spark, sf_dir), encoding).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    flagged = flag_contamination(
        _read_documents(spark, sf_dir), BENCHMARK.read(spark, sf_dir)
    )
    metric_cols = ("coverage", "matched_words", "changed_slots")
    return flagged.select(
        "doc_id", "contaminated", "item_id", *metric_cols, "short_item_id"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on two thirds of the labels."""
    docs = _read_documents(spark, sf_dir).select("doc_id", "text")
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, sf_dir), fit_character_model(docs)
    )
    return _select_predictions(score_toxicity(docs, model, threshold=0.7))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text after removing lines whose template recurs in the corpus."""
    cleaned = drop_template_lines(_read_documents(spark, sf_dir))
    return cleaned.select(
        "doc_id", "text", size("dropped_lines").alias("n_dropped_lines")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for quality with a model trained on two thirds of the labels."""
    statistics = _materialize_statistics(spark, sf_dir)
    examples = statistics.join(_read_training_labels(spark, sf_dir), "doc_id")
    return _select_predictions(
        score_quality(statistics, fit_quality_model(examples), threshold=0.5)
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top 2,000 bigram and trigram collocations for each language."""
    return mine_collocations(_read_documents(spark, sf_dir)).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "total_words AS n",
        "score",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    configure_python_workers(spark)
    extracted = extract_main_text(PAGES.read(spark, sf_dir))
    return extracted.select(
        "page_id", "url", "text", expr("bigint(length(text)) AS n_chars")
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    configure_python_workers(spark)
    return DOCUMENTS.read(spark, sf_dir)


def _materialize_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = _read_documents(spark, sf_dir).select("doc_id", "lang", "source", "text")
    return materialize(with_text_statistics(docs).drop("text"), "text-statistics")


def _fold_index(folds: int) -> Column:
    """Assign a fold by hashing `doc_id`. Null ids map to fold 0."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % folds


def _read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (
        LABELS.read(spark, sf_dir).select(*LABELS.columns).filter(_fold_index(3) != 1)
    )


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", (_fold_index(3) == 1).alias("held_out"), "score", "predicted"
    )
