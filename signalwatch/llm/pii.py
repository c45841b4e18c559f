"""PII detection and redaction using gradient boosting over candidate spans.

High-recall patterns generate overlapping candidate spans. Boosted trees score each candidate on
format and context features, and thresholds on the calibrated probabilities decide what is redacted.
Base spans, which are matched by strict patterns and checksums, are always redacted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    inline_outer,
    lit,
    pmod,
    xxhash64,
)

from signalwatch.llm.boosting import BoostedTrees, fit_platt, fit_trees, sigmoid
from signalwatch.llm.corpus import apply_arrow_udf, whole_text
from signalwatch.llm.pii_candidates import (
    PII_KINDS,
    find_base_spans,
    find_candidate_spans,
    extract_span_features,
)

Finding = tuple[str, int, int, float, bool]

_SPAN_FIELDS = "kind: string, start: bigint, end: bigint"
_FINDINGS_SCHEMA = f"array<struct<{_SPAN_FIELDS}, probability: double, base: boolean>>"
_CANDIDATE_BATCH_SIZE = 4096
_MIN_THRESHOLD = 0.5


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def find(self, text: str) -> list[Finding]:
        """Return base spans and accepted candidates, sorted by start, then by ``PII_KINDS`` order.

        Overlapping candidates are resolved by highest probability, then longest span, then earliest
        start. Candidates fully covered by base spans are redundant and are dropped.
        """
        findings = [(*span, 1.0, True) for span in find_base_spans(text)]
        base_mask = bytearray(len(text))
        selected_mask = bytearray(len(text))
        for _, start, end, _, _ in findings:
            base_mask[start:end] = b"\1" * (end - start)
        for finding in sorted(
            self._accepted(text), key=lambda f: (-f[3], f[1] - f[2], f[1])
        ):
            _, start, end, _, _ = finding
            if not any(selected_mask[start:end]):
                selected_mask[start:end] = b"\1" * (end - start)
                if not all(base_mask[start:end]):
                    findings.append(finding)
        return sorted(
            findings,
            key=lambda finding: (finding[1], PII_KINDS.index(finding[0]), finding[2]),
        )

    def _accepted(self, text: str) -> Iterator[Finding]:
        candidates = find_candidate_spans(text)
        while spans := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            margins = self.trees.margins(
                np.array([extract_span_features(text, *span) for span in spans])
            )
            probabilities = sigmoid(self.slope * margins + self.intercept).tolist()
            for span, probability in zip(spans, probabilities, strict=True):
                if probability >= self.thresholds[span[0]]:
                    yield *span, probability, False


def fit_pii_detector(
    examples: DataFrame, target_precision: float = 0.95, max_candidates: int = 100_000
) -> PiiDetector:
    """Train a detector on rows of ``text`` and ground-truth ``spans`` (kind, start, end).

    Candidates are generated and labelled on the executors, and at most ``max_candidates`` are
    sampled to the driver. Candidates from a third of the texts are held out to calibrate the
    probabilities and to select each kind's lowest threshold that meets ``target_precision``.
    Thresholds are never below 0.5.
    """

    def featurize_candidates(text: str) -> list[tuple]:
        return [
            (span, extract_span_features(text, *span))
            for span in find_candidate_spans(text)
        ]

    candidates_schema = (
        f"array<struct<span: struct<{_SPAN_FIELDS}>, features: array<double>>>"
    )
    sample = (
        examples.select(
            "text",
            "spans",
            inline_outer(
                apply_arrow_udf(featurize_candidates, candidates_schema, whole_text())
            ),
        )
        .where(col("span").isNotNull())
        .select(
            xxhash64("text", "span").alias("draw"),
            (pmod(xxhash64("text"), lit(3)) == 0).alias("held_out"),
            coalesce(array_contains("spans", col("span")), lit(False)).alias("label"),
            "span.kind",
            "features",
        )
        .orderBy("draw")
        .limit(max_candidates)
        .toPandas()
    )
    held_out, labels = sample["held_out"].to_numpy(), sample["label"].to_numpy(
        np.float64
    )
    if len(sample.drop_duplicates(["held_out", "label"])) < 4:
        raise ValueError(
            "too few examples: fitting and calibration need true and false candidates"
        )
    features = np.stack(sample["features"])
    trees = fit_trees(features[~held_out], labels[~held_out])
    margins, labels = trees.margins(features[held_out]), labels[held_out]
    slope, intercept = fit_platt(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    kinds = sample["kind"][held_out].to_numpy()
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in PII_KINDS
    }
    return PiiDetector(trees, slope, intercept, thresholds)


def redact_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add columns for the detected PII ``spans`` and the ``redacted`` text, without a shuffle.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a
    ``probability`` and a ``base`` flag. Spans are replaced by a placeholder such as "[EMAIL]";
    overlapping spans are merged and use the kind of the first span.

    Null text is treated as empty, and long texts are not truncated. Rows are processed
    independently, so null or duplicate ids and empty input are supported. Existing ``spans`` and
    ``redacted`` columns are overwritten; all other columns are preserved.
    """

    def detect_and_redact(text: str) -> list[tuple]:
        findings = detector.find(text)
        return [(findings, _redact_text(text, findings) if findings else None)]

    result_col = apply_arrow_udf(
        detect_and_redact,
        f"array<struct<spans: {_FINDINGS_SCHEMA}, redacted: string>>",
        whole_text(),
    )
    redacted_df = documents.drop("spans", "redacted").select(
        "*", inline_outer(result_col)
    )
    return redacted_df.withColumn("redacted", coalesce("redacted", whole_text()))


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold that meets the target precision, or 1.0 if none does."""
    for threshold in [
        _MIN_THRESHOLD,
        *np.unique(probabilities[probabilities > _MIN_THRESHOLD]),
    ]:
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= target_precision * len(accepted_labels):
            return float(threshold)
    return 1.0


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, position = [], 0
    for kind, start, end, _, _ in findings:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
