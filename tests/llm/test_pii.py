"""Test PII detection against reference regexes and on held-out examples. All data is synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalwatch.llm.boosting import fit_platt, fit_trees, sigmoid
from signalwatch.llm.pii import fit_pii_detector, redact_pii
from signalwatch.llm.pii_candidates import find_base_spans
from signalwatch.llm.pii_examples import generate_synthetic_examples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_plausible(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.fixture(scope="module")
def detector(spark):
    return fit_pii_detector(generate_synthetic_examples(spark))


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+-( é٣0", "@b.c", "1.2.", "256", "0000", "4242 4242", "+1"]
        )
    )
)
def test_base_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert find_base_spans(text) == [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_plausible(kind, match[0])
    ]


def test_trees_learn_xor_and_calibration_recovers_label_noise():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    true_labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0.25)
    labels = (true_labels ^ (rng.random(6000) < 0.1)).astype(float)
    margins = fit_trees(features[:4000], labels[:4000], trees=8, depth=3).margins(
        features[4000:]
    )
    assert ((margins > 0) == true_labels[4000:]).mean() > 0.97
    slope, intercept = fit_platt(margins, labels[4000:])
    assert sigmoid(slope * margins + intercept)[margins > 0].mean() == pytest.approx(
        0.9, abs=0.04
    )


def test_recall_and_precision_on_held_out_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 1000, seed=1).selectExpr(
        "text", "spans AS truth"
    )
    true_positives = num_predicted = num_labeled = 0
    for row in redact_pii(examples, detector).collect():
        spans = {span[:3] for span in row.spans}
        true_positives += len(spans & set(map(tuple, row.truth)))
        num_predicted = num_predicted + len(spans)
        num_labeled = num_labeled + len(row.truth)
    assert true_positives / num_labeled > 0.96 and true_positives / num_predicted > 0.93


def test_redaction_uses_context_and_handles_edge_case_rows(documents, detector):
    non_pii_texts = [
        "Order 4155550123 left on 2024-03-04 at 10:30:15, see us at example.com.",
        f"commit {'0f3a' * 10} of std::vector, ISBN 978-3-161-48410-0",
        "1" * 300_000 + " " + "a" * 300_000,
    ]
    expected_by_text = {
        None: "",
        "Phone: 4155550123 or (415) 555-0123.": "Phone: [PHONE] or [PHONE].",
        "😀 kim@example.org, kim [at] example [dot] org": "😀 [EMAIL], [EMAIL]",
        f'password = "{"0f3a" * 10}"': 'password = "[SECRET]"',
        "Pay 4242 4242 4242 4242 or DE89 3704 0044 0532 0130 00 now": "Pay [CARD] or [IBAN] now",
        "from +1 (415) 555-0123 192.0.2.17 and 2001:db8::8a2e:370": "from [PHONE] [IP] and [IP]",
        **{text: text for text in non_pii_texts},
    }
    rows = [(None, text) for text in [*expected_by_text, None]]
    redacted = (
        redact_pii(documents(rows), detector).select("redacted", "score").collect()
    )
    assert redacted == [(expected_by_text[text], "extra") for _, text in rows]
    assert redact_pii(documents([]), detector).isEmpty()


def test_rejects_too_few_training_examples(spark):
    with pytest.raises(ValueError, match="too few examples"):
        fit_pii_detector(generate_synthetic_examples(spark, 0))
