"""Test license scanning against a naive search and on modified license notices."""

import random
import re

import pytest

from signalwatch.llm.licenses import (
    BASE_PHRASES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
    scan_licenses,
)
from signalwatch.llm.queries import license_notices
from signalwatch.sources.tables import table_path
from tests.comparison import assert_same_rows


def reference_license_search(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    matches = [
        (start, phrase.label)
        for phrase in BASE_PHRASES
        for start in range(len(words))
        if b" ".join(words[start : start + len(phrase.words)]) == phrase.text.encode()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_range = (min(starts, default=None), max(starts, default=None))
    return doc_id, len(words), len(matches), *start_range, ",".join(labels)


def test_base_phrases_match_consecutive_words(spark, documents, tmp_path):
    rng = random.Random(0)
    parts = "cc by|NC|cc|Under THE|mit|MİT|license|apache License|version 2".split("|")
    separators = [" ", " ", "-", "_", ",\n", " "]
    texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(120))
        for _ in range(60)
    ]
    texts += [None, "", "...", "cc by", "cc by nc " * 3, "word " * 200_000 + "CC BY-NC"]
    rows = [*enumerate(texts), (None, "cc by nc"), (0, "same id")]
    documents([*rows, rows[0]]).write.parquet(table_path(str(tmp_path), "documents"))
    result = license_notices(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in result], [reference_license_search(*row) for row in rows]
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in result
    )


def test_modified_notices_are_merged_across_diagonals_and_verified(documents):
    mit_words = NOTICE_TEMPLATES[0].words
    gpl = next(t for t in NOTICE_TEMPLATES if "either version 3" in t.text)
    texts = [
        ["preface", *mit_words[:7], "whatsoever", *mit_words[7:13], *mit_words[14:]],
        [*mit_words[:9], *["filler"] * 30, *mit_words[9:]],
        [*mit_words[10:], *mit_words[:10]],
        mit_words[:6],
        gpl.words,
    ]
    scanned = scan_licenses(
        documents((n, " ".join(words)) for n, words in enumerate(texts))
    )
    assert_same_rows(
        scanned.selectExpr("doc_id", "inline(notices)").drop("template").collect(),
        [
            (0, 1, 20, "mit", 19 / 20, False),
            (4, 0, len(gpl.words) - 1, "gpl-3", 1.0, True),
        ],
    )


def test_handles_empty_input_and_rejects_short_template(documents):
    assert scan_licenses(documents([])).isEmpty()
    with pytest.raises(ValueError, match="needs 3 words"):
        scan_licenses(documents([]), [LicenseTemplate("mit", "MIT license")])
