"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. Every stage but the last returns the ``documents`` columns and drops any others. Nulls,
empty and long texts, ties, duplicate rows and empty tables are handled as documented by the
stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, struct

from signalwatch.llm.corpus import DOCUMENT_COLUMNS, read_documents, read_labels
from signalwatch.llm.line_dedup import deduplicate_lines
from signalwatch.llm.mixing import plan_mix
from signalwatch.llm.packing import chunk_documents, pack_pieces
from signalwatch.llm.quality import fit_quality_model, is_held_out, score_quality
from signalwatch.llm.simhash import drop_near_copies
from signalwatch.llm.staging import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    train_labels = read_labels(spark, sf_dir).where(~is_held_out())
    model = fit_quality_model(read_documents(spark, sf_dir), train_labels)
    return (
        score_quality(docs, model)
        .where(col("predicted") == 1)
        .select(*DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and drop documents that become blank as a result."""
    deduplicated_df = deduplicate_lines(docs.select(*DOCUMENT_COLUMNS))
    # The inline generator blocks predicate pushdown, which would rebuild every text a second time.
    return (
        deduplicated_df.select(inline(array(struct("*"))))
        .where((col("n_removed") == 0) | col("text").rlike(r"\S"))
        .withColumn("n_chars", length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_copies(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the default source mix, so each appears zero, one or two times."""
    return plan_mix(docs).take(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their ``token_ids`` and positions in 2,048-token sequences.

    ``assemble_sequences`` can build the training rows from this result alone.
    """
    return pack_pieces(
        chunk_documents(docs).withColumn("ids_crc32", crc32("token_ids"))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
