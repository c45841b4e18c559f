"""Document quality scoring with regularised quadratic discriminant analysis (QDA).

Good and bad documents are each modelled as a Gaussian over transformed statistics of the full
text. Good documents cluster tightly in this feature space, while bad ones deviate in many
directions. Per-class covariances capture this, whereas a linear classifier cannot.
"""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, arrow_udf, col, crc32, posexplode_outer

from signalwatch.llm.corpus import apply_arrow_udf, values_of, whole_text
from signalwatch.llm.staging import estimate_task_count
from signalwatch.tuning import broadcast_if_small

STATISTICS = (
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "space_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_line_share",
    "open_line_share",
    "brevity",
    "word_count",
    "word_length",
    "line_length",
)

_PUNCTUATION = ".,;:'\"()-‘’“”«»–—、。，"
_SENTENCE_ENDS = tuple(".?!\"'”»。？！")
_UPPER, _DIGIT, _MARK, _SYMBOL, _SPACE, _LETTER = range(6)
MIN_VARIANCE = 1e-6


def _character_class(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LETTER
    if character.isspace():
        return _SPACE
    if character.isdigit():
        return _DIGIT
    return _MARK if character in _PUNCTUATION else _SYMBOL


def document_statistics(text: str) -> list[float]:
    """Compute the ``STATISTICS`` of a text, taking square roots of ratios and logs of lengths.

    Both transforms stabilise the variance. For empty text, ``brevity`` is at its maximum and all
    other statistics are zero.
    """
    code_point_counts = np.bincount(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    code_points = np.flatnonzero(code_point_counts)
    class_counts = [0] * 6
    for code_point, count in zip(
        code_points.tolist(), code_point_counts[code_points].tolist(), strict=True
    ):
        class_counts[_character_class(chr(code_point))] += count
    words = text.split()
    word_counts = Counter(words)
    num_bigrams = max(len(words) - 1, 0)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    ratios = [
        *((count, len(text)) for count in class_counts[:_LETTER]),
        (max(word_counts.values(), default=1) - 1, len(words)),
        (len(words) - len(word_counts), len(words)),
        (num_bigrams - len(set(zip(words, words[1:]))), num_bigrams),
        (len(lines) - len(set(lines)), len(lines)),
        (sum(not line.endswith(_SENTENCE_ENDS) for line in lines), len(lines)),
        (1, len(words) + 1),
    ]
    lengths = [
        (len(words), 1),
        (len(text) - class_counts[_SPACE], len(words)),
        (len(words), len(lines)),
    ]
    return [
        *(
            math.sqrt(numerator / max(denominator, 1))
            for numerator, denominator in ratios
        ),
        *(math.log1p(total / max(count, 1)) for total, count in lengths),
    ]


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian weighted by its class prior, with the covariance stored as a Cholesky factor."""

    mean: np.ndarray
    cholesky: np.ndarray
    log_prior: float

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        """Return each row's prior-weighted log density, up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.cholesky, (statistics - self.mean).T)
        mahalanobis = (whitened**2).sum(axis=0)
        return self.log_prior - np.log(self.cholesky.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class densities for bad (label 0) and good (label 1) documents."""

    bad: ClassDensity
    good: ClassDensity

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of statistics."""
        log_odds = self.good.log_density(statistics) - self.bad.log_density(statistics)
        return np.exp(-np.logaddexp(0, -log_odds))


def is_held_out() -> Column:
    """Return a predicate that deterministically holds out a third of the ids for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit both class densities on all documents with a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    the diagonal of the overall covariance by ``shrinkage``, which keeps it invertible. Only the
    aggregated moments of each class are collected to the driver.

    Null ids and labels are ignored, and labels are deduplicated. If either class has no examples,
    every text is scored with the smoothed prior of the good class, which is 0.5 if both are empty.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
    valid_labels = labels.where(col("quality").isin(0, 1)).select("doc_id", "quality")
    label_count = valid_labels.count()
    valid_labels = broadcast_if_small(
        valid_labels.distinct().coalesce(estimate_task_count(label_count)), label_count
    )
    moments = _compute_class_moments(
        documents.select("doc_id", "text").join(valid_labels, "doc_id")
    )
    total_count, overall_mean, overall_cov = _estimate_gaussian(moments.sum(axis=0))
    class_params = [_estimate_gaussian(class_moments) for class_moments in moments]
    if not all(count for count, _, _ in class_params):
        class_params = [
            (count, overall_mean, overall_cov) for count, _, _ in class_params
        ]
    pooled_cov = sum(count * covariance for count, _, covariance in class_params) / max(
        total_count, 1
    )
    diagonal_cov = np.diag(np.maximum(overall_cov.diagonal(), MIN_VARIANCE))

    def build_density(
        count: float, mean: np.ndarray, covariance: np.ndarray
    ) -> ClassDensity:
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        cholesky = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
        )
        return ClassDensity(mean, cholesky, math.log((count + 1) / (total_count + 2)))

    return QualityModel(*(build_density(*params) for params in class_params))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if score >= 0.5.

    Rows are scored independently on their full text, without a shuffle, so null or duplicate ids
    and empty input are supported. Null text is treated as empty. Existing ``score`` and
    ``predicted`` columns are overwritten; all other columns are preserved.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        statistics = np.array([document_statistics(text) for text in values_of(texts)])
        return pa.array(model.probabilities(statistics.reshape(-1, len(STATISTICS))))

    scored_df = documents.withColumn(
        "score", arrow_udf(score_batch, "double")(whole_text())
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) per label, giving count, sums and cross products."""
    size = len(STATISTICS) + 1
    statistics = apply_arrow_udf(document_statistics, "array<double>", whole_text())
    sums_df = (
        examples.select("quality", array_prepend(statistics, 1.0).alias("terms"))
        .select("*", posexplode_outer("terms").alias("row", "term"))
        .groupBy(col("quality").cast("int"), "row")
        .agg(*[F.sum(col("term") * col("terms")[column]) for column in range(size)])
    )
    moments = np.zeros((2, size, size))
    for label, row, *products in sums_df.coalesce(size).collect():
        moments[label, row] = products
    return moments


def _estimate_gaussian(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Derive the count, mean and covariance from a moment matrix."""
    count = moments[0, 0]
    mean = moments[0, 1:] / max(count, 1)
    return count, mean, moments[1:, 1:] / max(count, 1) - np.outer(mean, mean)
