"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the
last return only the columns of the documents table. Every stage accepts empty input, and texts are
never truncated. See each operator's documentation for how it handles null ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size, when

from cadencia.llm.batches import configure_python_workers
from cadencia.llm.decontamination import drop_contaminated
from cadencia.llm.language import fit_language_profiles, filter_by_language
from cadencia.llm.line_templates import drop_template_lines
from cadencia.llm.packing import pack_documents
from cadencia.llm.queries import WORD_VOCABULARY
from cadencia.llm.simhash import drop_near_duplicates
from cadencia.llm.tables import BENCHMARK, DOCUMENTS
from cadencia.llm.tokenizer import Encoding, resolve_vocabulary_path
from cadencia.session import scratch_under, new_scratch_path
from cadencia.sources.files import compute_files_checksum
from cadencia.sources.output import OutputFolder


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    min_score: float = 0.5,
    keep_unlabelled: bool = False,
) -> DataFrame:
    """Fit language profiles on labelled rows and drop texts below `min_score` for every language.

    A language with no labelled rows is therefore dropped entirely, unless `keep_unlabelled` exempts
    rows with a null `lang`. If no row is labelled, all are exempt. Null texts and texts without
    letters are always dropped. Ties between languages have no effect, and duplicate rows are kept
    or dropped together.
    """
    configure_python_workers(spark)
    docs, profiles = docs.select(*DOCUMENTS.columns), fit_language_profiles(docs)
    is_exempt = col("lang").isNull() & keep_unlabelled if profiles.grams else lit(True)
    filtered_docs = filter_by_language(
        docs.filter(~is_exempt), profiles, min_score=min_score
    )
    return filtered_docs.union(docs.filter(is_exempt & col("text").rlike(r"\p{L}")))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop documents left blank, and update `n_chars` for edited texts.

    Texts that were already null or blank are unchanged. Each template's first occurrence in the
    document with the smallest id is kept. Ties on id are broken by a hash of the text, and
    duplicate rows get the same edits.
    """
    is_unchanged = size("dropped_lines") == 0
    return (
        drop_template_lines(docs)
        .filter(is_unchanged | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(*DOCUMENTS.columns)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest id in each group of near duplicates.

    Texts without words form one group. Exactly one row is kept even with tied ids or duplicates.
    """
    configure_python_workers(spark)
    return drop_near_duplicates(
        docs.select(*DOCUMENTS.columns), shingle_words=3, max_distance=2
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`. Null and empty texts are kept.

    Each row's text is checked independently, so duplicate ids and rows do not affect the result.
    """
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir)).select(
        *DOCUMENTS.columns
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's token ids and position.

    A null or empty text yields only the end-of-text token. Duplicate rows are all packed, and
    chunks of equal length are ordered by id and text.
    """
    configure_python_workers(spark)
    chunks = pack_documents(docs, Encoding(resolve_vocabulary_path(WORD_VOCABULARY)))
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Each stage's result is written as Parquet to its own folder under `output` (by default a new
    folder in the shared scratch space) and read back for the next stage. A rerun with the same
    `output` skips stages already completed with the same input files and options, and recomputes
    the rest. `output/scratch` can be deleted once the run has finished.
    """
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    input_version = f"{compute_files_checksum(docs)} and {compute_files_checksum(BENCHMARK.read(spark, sf_dir))}"
    with scratch_under(spark, f"{output_dir}/scratch"):
        for name, stage in STAGES:
            stage_output = OutputFolder(spark, f"{output_dir}/{name}")
            label = f"from {input_version} with {getattr(stage, 'keywords', {})}"
            if stage_output.snapshot().label != label:
                with stage_output.replace(label) as draft:
                    draft.write("rows", stage(spark, docs, sf_dir))
            snapshot = stage_output.snapshot()
            docs, input_version = snapshot.read("rows"), snapshot.run_id
    return docs
