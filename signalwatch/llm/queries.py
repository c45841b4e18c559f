"""Queries that run each operator on its full input table, all taking ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from signalwatch.llm.corpus import read_documents, read_labels, read_pages
from signalwatch.llm.exact_dedup import find_exact_copies
from signalwatch.llm.html_extraction import extract_main_text
from signalwatch.llm.licenses import BASE_PHRASES, NOTICE_TEMPLATES, scan_licenses
from signalwatch.llm.line_dedup import deduplicate_lines
from signalwatch.llm.mixing import plan_mix
from signalwatch.llm.packing import plan_packing
from signalwatch.llm.pii import fit_pii_detector, redact_pii
from signalwatch.llm.pii_examples import generate_synthetic_examples
from signalwatch.llm.quality import fit_quality_model, is_held_out, score_quality
from signalwatch.llm.simhash import find_near_duplicates


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the ``held_out`` third."""
    documents = read_documents(spark, data_dir)
    model = fit_quality_model(
        documents, read_labels(spark, data_dir).where(~is_held_out())
    )
    scored_df = score_quality(documents, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, top score and verbatim base phrase positions."""

    def format_labels(notices_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{notices_col}.label")), ",")

    base_notices = F.filter(
        "notices",
        lambda notice: notice.verbatim & (notice.template < len(BASE_PHRASES)),
    )
    scanned_df = scan_licenses(
        read_documents(spark, data_dir), (*BASE_PHRASES, *NOTICE_TEMPLATES)
    )
    return scanned_df.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk when packed into 2,048-token sequences."""
    return plan_packing(read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    extracted_df = extract_main_text(read_pages(spark, data_dir))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate component."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    components_df = find_near_duplicates(read_documents(spark, data_dir))
    return components_df.select("doc_id", fingerprint, "component_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of its base spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.base)
    detector = fit_pii_detector(generate_synthetic_examples(spark))
    return redact_pii(read_documents(spark, data_dir), detector).select(
        "doc_id",
        *[
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default source mix."""
    return plan_mix(read_documents(spark, data_dir)).words_taken()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    return find_exact_copies(read_documents(spark, data_dir), keep="largest")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(read_documents(spark, data_dir).select("doc_id", "text"))
