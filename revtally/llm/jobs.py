"""Jobs that run the corpus operators on whole tables and return one summary row per document."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from revtally.llm.arrays import WHITESPACE
from revtally.llm.decontamination import Benchmark, mark_contamination
from revtally.llm.exact_dedup import mark_exact_duplicates
from revtally.llm.frames import text_of
from revtally.llm.language_id import fit_language_model, identify_languages
from revtally.llm.pii import detect_pii
from revtally.llm.pii_formats import VALIDATED_KINDS
from revtally.llm.quality import compute_document_statistics, fit_quality_model
from revtally.llm.segmentation import sample_segmentations
from revtally.llm.simhash import mark_near_duplicates
from revtally.llm.substring_dedup import remove_duplicate_passages
from revtally.llm.tables import read_corpus_table
from revtally.llm.vocabularies import PieceVocabulary
from revtally.sources.workspace import materialize


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    cleaned = remove_duplicate_passages(_read_documents(spark, data_dir))
    # The pattern skips single spaces, which are by far the most common separator.
    kept_words = trim(regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", _sha256(kept_words, "kept"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's validated PII by kind and list all spans as ``kind:start:end``."""
    spans = col("pii_spans")
    validated_spans = F.filter(spans, lambda span: span["checked"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(validated_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, VALIDATED_KINDS),
        _sha256(_format_spans(validated_spans), "base"),
        _format_spans(spans).alias("spans"),
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, with a round-trip check."""
    encoded = sample_segmentations(
        _read_documents(spark, data_dir), PieceVocabulary.load(model_file)
    )
    return encoded.select("doc_id", "segmentations", "round_trip")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items and flag contaminated documents."""
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    return mark_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ","), "items"),
        "contaminated",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _is_in_fold(0, of=5))
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    statistics = compute_document_statistics(text_of("text")).alias("statistics")
    held_out = _is_in_fold(1, of=3).alias("held_out")
    features = materialize(
        _read_documents(spark, data_dir).select("doc_id", held_out, statistics)
    )
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .distinct()
    )
    model = fit_quality_model(features.filter("NOT held_out").join(labels, "doc_id"))
    scored = features.select(
        "doc_id", "held_out", model.score(col("statistics")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    stripped = reduce(
        lambda acc, char: replace(acc, lit(char)), WHITESPACE, text_of("text")
    )
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", _sha256(stripped, "text")
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    marked = mark_near_duplicates(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return marked.select("doc_id", fingerprint, "component_id")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_in_fold(fold: int, of: int) -> Column:
    """Test fold membership by a deterministic hash of the id. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sha256(text: Column, name: str) -> Column:
    return sha2(text, 256).alias(f"{name}_sha256")


def _format_spans(spans: Column) -> Column:
    """Join spans into a string, sorted by kind (validated kinds first) and then start offset."""

    def to_sort_key(span: Column) -> Column:
        kind_rank = array_position(lit(list(VALIDATED_KINDS)), span["kind"])
        label = concat_ws(":", span["kind"], span["start"], span["end"]).alias("label")
        return struct(kind_rank == 0, kind_rank, span["kind"], span["start"], label)

    return array_join(sort_array(transform(spans, to_sort_key))["label"], ",")
