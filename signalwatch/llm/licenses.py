"""Detect license notices by n-gram matching and diagonal voting.

Each word trigram in a document is hashed and joined to an index of template trigrams. Hits are
grouped by diagonal: the document position minus the template offset, i.e. where the template would
start. A verbatim notice matches every trigram on one diagonal. Inserted or deleted words shift the
rest of a notice to a nearby diagonal, so nearby partial diagonals are merged and the resulting span
is verified against the template.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    flatten,
    get,
    greatest,
    lag,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from signalwatch.llm.corpus import document_key, whole_text
from signalwatch.tuning import broadcast_if_small, computed_once

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NGRAM_SIZE = 3
_DOCUMENT_KEYS = ["document", "n_words"]
_MATCH_KEYS = [*_DOCUMENT_KEYS, "template", "label", "template_words"]


@dataclass(frozen=True)
class LicenseTemplate:
    """A license label and the text that identifies it, which must have at least three words."""

    label: str
    text: str

    @property
    def words(self) -> list[str]:
        return re.findall(_WORD_PATTERN, self.text.encode().lower().decode())


# Short phrases that identify the three most common licenses.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the mit license"),
    LicenseTemplate("apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
)

# The names and standard notices of widely used licenses.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate(
        "gpl-2",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
    ),
    LicenseTemplate(
        "gpl-3",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = (*BASE_PHRASES, *NOTICE_TEMPLATES),
    min_score: float = 0.75,
    min_words: int = 8,
    max_shift: int = 4,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and ``notices`` sorted by position.

    Words are runs of letters, digits and non-ASCII characters; only A-Z are lowercased. Each notice
    has zero-based ``first_word`` and ``last_word`` positions, the ``template`` index and ``label``,
    and a ``score``: the number of words matched in order, divided by the length of the notice or
    the template, whichever is longer. All ``verbatim`` notices are reported. A fuzzy match may
    shift by up to ``max_shift`` words at a time, requires ``min_score`` and ``min_words`` matched
    words, and is dropped if it overlaps a higher-scoring notice. Ties are kept.

    Null and empty texts have no words or notices, and long texts are never truncated. A null ID is
    treated like any other ID, and rows with the same ID and text are deduplicated. Other columns
    are ignored regardless of name, and empty input yields an empty result.
    """
    diagonal_hits = _find_diagonal_hits(
        documents, _build_ngram_index(documents.sparkSession, templates)
    )
    spans = _verify_spans(_merge_nearby_diagonals(diagonal_hits, max_shift))
    is_notice = col("verbatim") | (col("score") >= min_score) & (
        col("shared") >= min_words
    )
    notice = struct("first_word", "last_word", "template", "label", "score", "verbatim")
    document_notices = spans.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_list(when(is_notice, notice))).alias("notices")
    )
    return document_notices.select(
        "document.doc_id", "n_words", _filter_best_notices("notices").alias("notices")
    )


def _build_ngram_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = []
    for template_id, template in enumerate(templates):
        words = template.words
        if len(words) < _NGRAM_SIZE:
            raise ValueError(f"a template needs {_NGRAM_SIZE} words: {template.text!r}")
        rows += [
            (
                template_id,
                template.label,
                len(words),
                offset,
                words[offset : offset + _NGRAM_SIZE],
            )
            for offset in range(len(words) - _NGRAM_SIZE + 1)
        ]
    schema = (
        "template int, label string, template_words int, offset int, gram array<string>"
    )
    ngram_hash = xxhash64(*[col("gram")[i] for i in range(_NGRAM_SIZE)])
    ngram_index = spark.createDataFrame(rows, schema).withColumn(
        "gram_hash", ngram_hash
    )
    return broadcast_if_small(ngram_index, len(rows))


def _tokenize_words() -> Column:
    """Split the text into words, lowercasing only ASCII letters.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used
    only for pure ASCII text.
    """
    text = whole_text()
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _find_diagonal_hits(documents: DataFrame, ngram_index: DataFrame) -> DataFrame:
    """Collect n-gram ``hits`` per document, template and ``diagonal``, excluding hash collisions.

    Each document's first n-gram is kept even without a match, so a single scan yields at least one
    row for every document.
    """
    position = col("place")
    ngram = [get("words", position + i) for i in range(_NGRAM_SIZE)]
    hit = when(array(*ngram) == col("gram"), struct("place", "offset"))
    return (
        documents.select("doc_id", "text")
        .transform(computed_once, "document", document_key())
        .transform(computed_once, "words", _tokenize_words())
        .select("document", "words", posexplode_outer("words").alias("place", "word"))
        .join(ngram_index, xxhash64(*ngram) == col("gram_hash"), "left")
        .where(col("template").isNotNull() | (coalesce(position, lit(0)) == 0))
        .withColumn("n_words", size("words").cast("long"))
        .groupBy(*_MATCH_KEYS, (position - col("offset")).alias("diagonal"))
        .agg(collect_set(hit).alias("hits"))
    )


def _merge_nearby_diagonals(diagonal_hits: DataFrame, max_shift: int) -> DataFrame:
    """Merge partial diagonals at most ``max_shift`` apart into spans. Verbatim ones stay separate."""
    is_verbatim = size("hits") == col("template_words") - (_NGRAM_SIZE - 1)
    window = Window.partitionBy(*_MATCH_KEYS, "verbatim").orderBy("diagonal")
    shift = col("diagonal") - lag("diagonal").over(window)
    span_start_flag = when(~col("verbatim") & (shift <= max_shift), 0).otherwise(1)
    return (
        diagonal_hits.repartition("document")
        .withColumn("verbatim", is_verbatim)
        .withColumn("opens", span_start_flag)
        .withColumn("span", F.sum("opens").over(window))
        .groupBy(*_MATCH_KEYS, "verbatim", "span")
        .agg(sort_array(flatten(collect_list("hits"))).alias("hits"))
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Score each span by chaining hits that advance in both the text and the template."""

    def extend_chain(acc: Column, hit: Column) -> Column:
        step = least(hit.place - acc.place, hit.offset - acc.offset, lit(_NGRAM_SIZE))
        return when(step > 0, hit.withField("shared", acc.shared + step)).otherwise(acc)

    first_hit = get("hits", 0)
    chain = aggregate(
        "hits", first_hit.withField("shared", lit(_NGRAM_SIZE)), extend_chain
    )
    span_length = col("last_word") - col("first_word") + 1
    return (
        spans.transform(computed_once, "chain", chain)
        .withColumn("first_word", first_hit.place.cast("long"))
        .withColumn("last_word", (col("chain.place") + (_NGRAM_SIZE - 1)).cast("long"))
        .withColumn("shared", col("chain.shared"))
        .withColumn("score", col("shared") / greatest(span_length, "template_words"))
    )


def _filter_best_notices(notices_col: str) -> Column:
    def has_higher_scoring_overlap(notice: Column) -> Column:
        return exists(
            notices_col,
            lambda other: (other.score > notice.score)
            & (other.first_word <= notice.last_word)
            & (other.last_word >= notice.first_word),
        )

    return F.filter(
        notices_col,
        lambda notice: notice.verbatim | ~has_higher_scoring_overlap(notice),
    )
