"""Corpus pipeline: language ID, deduplication, decontamination and sampled tokenization.

Each stage takes a session, the previous stage's output and the data directory. Every stage but the
last is a filter that preserves all input columns, including extra ones. Null text is treated as
empty, long texts are never truncated, and empty input produces empty output.

The stages lower the Arrow batch size to 8 MB unless the session already configures it. The setting
is not restored afterwards because their results are evaluated lazily.
"""

from pyspark.sql import DataFrame, SparkSession

from revtally.llm.decontamination import Benchmark, drop_contaminated
from revtally.llm.exact_dedup import drop_exact_duplicates
from revtally.llm.language_id import drop_unidentified, fit_language_model
from revtally.llm.segmentation import sample_segmentations
from revtally.llm.simhash import SimHash, drop_near_duplicates
from revtally.llm.tables import read_corpus_table
from revtally.llm.vocabularies import PieceVocabulary
from revtally.sources.workspace import materialize, scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on labelled rows; drop texts in unknown languages or without letters.

    Rows are classified by text only, so unlabelled rows can be kept and duplicate rows get the same
    result. If no row is labelled, no language is known and every text with a letter is kept.
    """
    _limit_arrow_batch_size(spark)
    return drop_unidentified(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace.

    Keeps the longest text, breaking ties by lowest id (nulls last). Identical rows are kept once.
    """
    _limit_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near duplicates."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, simhash=SimHash(shingle_words=4, max_distance=4))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with at least 5% benchmark overlap. Texts without words are kept."""
    _limit_arrow_batch_size(spark)
    return drop_contaminated(
        docs, Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``segmentations`` and ``round_trip``, seeding the sampling by row id."""
    _limit_arrow_batch_size(spark)
    return sample_segmentations(docs, PieceVocabulary.load()).drop("text")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Each task holds several off-heap copies of a batch, and executors don't release that memory.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "8m")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage.

    Intermediate tables are deleted once the final table is written.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
