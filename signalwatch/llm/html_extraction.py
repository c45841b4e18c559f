"""Extract the main text of web pages, removing boilerplate repeated across each host.

The token streams of a host's pages are concatenated, and a suffix array finds the shingles (word
n-grams, called ``stretches`` in columns and config) that occur on several distinct pages. Text
covered by these shingles is removed, and the run of unique blocks containing the article is kept.
Semantic markup is also used, since rotating ads and reader comments do not repeat across pages.

Pages are deduplicated first. Large hosts are then split into shards of bounded size, which only
generate candidate shingles. Candidates are counted over the whole host, so the output does not
depend on the sharding.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import dropwhile, groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from signalwatch.llm.corpus import apply_arrow_udf, values_of, whole_text
from signalwatch.llm.html_blocks import Block, Element, split_blocks
from signalwatch.llm.staging import materialize, materialize_lookup, estimate_task_count
from signalwatch.llm.substrings import HASH_MULTIPLIER
from signalwatch.llm.suffix_array import find_shared_shingles

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}
_SHARD_PARTITION_FACTOR = 2
_NUM_SHUFFLE_PASSES = 2
_TYPICAL_REPEATS = 5
_REPEATED_BLOCK_RATIO = 0.8
_TITLE_WORDS = 15
_LEAD_WEIGHT = 4

# Tags that make up body text.
_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_TEXT_TAGS = _HEADING_TAGS | {"p", "pre"}
_TEXT_GROUP_TAGS = frozenset(["blockquote", "dd", "dl", "dt", "li", "ol", "ul"])


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying repeated text as boilerplate.

    Text is compared as shingles of ``stretch_words`` words. Shorter blocks match only if they also
    have the same tag path.

    Outside the article, a shingle is boilerplate if it occurs on at least the ``repeated`` fraction
    of the host's distinct pages, with a minimum of two. Occurring on ``repeated_pages`` pages also
    qualifies regardless of the fraction (e.g. a section-specific notice), provided the article
    itself occurs on fewer. Inside the article, where pages may quote or copy each other, it must
    occur on at least the ``template`` fraction and on at least ``template_pages`` pages.
    """

    stretch_words: int = 8
    repeated: float = 0.1
    template: float = 0.8
    template_pages: int = 3
    repeated_pages: int = 5


def extract_main_text(
    pages: DataFrame,
    boilerplate: BoilerplateConfig = BoilerplateConfig(),
    shard_pages: int = 256,
    shard_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Whitespace is collapsed and blocks are joined with a single space. Pages are never truncated.
    Null or empty HTML, or a page without an article, yields an empty string. If ``url`` is null or
    has no host, extraction relies on markup alone. IDs may be null. Duplicate rows get the same
    result, and duplicate pages do not cause their text to be classified as boilerplate. Ties
    between article candidates go to the first one. Other columns are ignored regardless of name,
    and empty input yields an empty result.
    """
    pages_with_host = pages.select(
        "page_id",
        "url",
        _extract_host().alias("host"),
        whole_text("html").alias("html"),
    )
    num_tasks = estimate_task_count(pages.count() * _TYPICAL_REPEATS)
    streams = materialize(
        _build_token_streams(pages_with_host, boilerplate.stretch_words),
        _COMPRESSION_SETTINGS,
    )
    distinct_pages = _deduplicate_streams(streams, num_tasks)
    shards = _assign_shards(distinct_pages, shard_pages, shard_bytes, num_tasks)
    candidates = materialize(
        _find_candidate_shingles(shards, boilerplate, num_tasks).coalesce(num_tasks)
    )
    host_repeats = materialize(
        _count_host_repeats(distinct_pages, candidates, boilerplate).coalesce(num_tasks)
    )
    pages_with_counts = pages_with_host.join(host_repeats, "host", "left")
    # If the markup identifies the article, only template text is removed, so host-level counts suffice.
    unmarked_pages = streams.where("unnamed")
    if not unmarked_pages.isEmpty():
        pages_with_counts = _with_page_repeats(
            pages_with_counts, unmarked_pages, distinct_pages, boilerplate
        )
    extract_text = partial(_extract_page_text, boilerplate)
    text = apply_arrow_udf(
        extract_text, "string", "html", "stretches", "counts", "pages"
    )
    return pages_with_counts.select("page_id", "url", text.alias("text"))


def _extract_host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))


def _page_key() -> Column:
    return unhex(sha2("html", 256))


def _build_token_streams(pages_with_host: DataFrame, shingle_size: int) -> DataFrame:
    """Return serialized ``lines``, a token ``digest`` and a ``row`` ID for each page with a host.

    ``unnamed`` flags pages that contain prose but whose markup does not identify a single article.
    """

    def parse_page(page: str) -> tuple:
        blocks = split_blocks(page)
        lines = _serialize_blocks(blocks, shingle_size)
        prose_blocks = [
            block for block in blocks if not (block.furniture or block.mostly_links)
        ]
        is_unmarked = (
            bool(prose_blocks) and len(_find_content_scopes(prose_blocks)) != 1
        )
        return (
            lines,
            len(lines),
            xxhash.xxh128_digest(lines.replace(b"\n", b" ")),
            is_unmarked,
        )

    stream = apply_arrow_udf(
        parse_page, "lines binary, size bigint, digest binary, unnamed boolean", "html"
    )
    return (
        pages_with_host.where(col("host").isNotNull())
        .select("host", _page_key().alias("page"), stream.alias("stream"))
        .select("host", "page", "stream.*", monotonically_increasing_id().alias("row"))
    )


def _deduplicate_streams(streams: DataFrame, num_tasks: int) -> DataFrame:
    """Drop empty token streams and deduplicate the rest by host and digest."""
    non_empty = streams.where(col("size") > 0)
    row_key = struct("page", "row")
    duplicates = (
        non_empty.groupBy("host", "digest")
        .agg(F.min(row_key).alias("first"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return (
        non_empty.join(
            materialize_lookup(duplicates.coalesce(num_tasks)),
            ["host", "digest"],
            "left",
        )
        .where(isnull("first") | (col("first") == row_key))
        .select("host", "digest", "size", "lines")
    )


def _assign_shards(
    pages: DataFrame, shard_pages: int, shard_bytes: int, num_tasks: int
) -> DataFrame:
    """Assign each page to a ``shard`` by hash; ``split`` flags hosts with multiple shards."""
    num_shards = greatest(count("*") / shard_pages, F.sum("size") / shard_bytes)
    large_hosts = (
        pages.groupBy("host")
        .agg(ceil(num_shards).alias("shards"))
        .where(col("shards") > 1)
    )
    shard_id = pmod(xxhash64("digest"), coalesce("shards", lit(1)))
    joined = pages.join(
        materialize_lookup(large_hosts.coalesce(num_tasks)), "host", "left"
    )
    return joined.select(
        "host", shard_id.alias("shard"), isnotnull("shards").alias("split"), "lines"
    )


def _split_shuffle_passes(shards: DataFrame) -> Iterator[DataFrame]:
    """Yield batches of shards to shuffle sequentially, reducing peak disk usage.

    Shards are few and large, so more partitions than usual are used to reduce skew.
    """
    num_partitions = _SHARD_PARTITION_FACTOR * int(
        shards.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    assigned_pass = pmod(xxhash64("host", "shard"), lit(_NUM_SHUFFLE_PASSES))
    for pass_index in range(_NUM_SHUFFLE_PASSES):
        yield shards.where(assigned_pass == pass_index).repartition(
            num_partitions, "host", "shard"
        )


def _find_candidate_shingles(
    shards: DataFrame, boilerplate: BoilerplateConfig, num_tasks: int
) -> DataFrame:
    """Return each host's distinct page count (``pages``) and candidate shingles (``stretches``).

    Each shard reports the shingles on at least half the ``repeated`` fraction of its pages, even if
    that is a single page, and the maximum count an omitted shingle could have (``unreported``).
    This gives an upper bound on every count, so no shingle that meets the threshold is missed.
    A row holds at most ``2 / repeated`` times as many shingles as the host's average page.
    """

    def count_shard(shard: pa.Table) -> pa.Table:
        count_floor = 1 if shard["split"][0].as_py() else 2
        min_count = max(math.ceil(len(shard) * boilerplate.repeated / 2), count_floor)
        shingles, counts = _count_shard_repeats(
            shard["lines"], boilerplate.stretch_words, min_count
        )
        return pa.table(
            {
                "host": pa.repeat(shard["host"][0], len(counts) + 1),
                "stretch": pa.array([None, *shingles], pa.int64()),
                "count": pa.array([len(shard), *counts], pa.int64()),
                "unreported": pa.repeat(min_count - 1, len(counts) + 1),
            }
        )

    def count_batch(batch: DataFrame) -> DataFrame:
        schema = "host string, stretch bigint, count bigint, unreported bigint"
        shard_counts = batch.groupBy("host", "shard").applyInArrow(count_shard, schema)
        return materialize(sum_counts(shard_counts).coalesce(num_tasks))

    def sum_counts(partial_counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("count", "unreported"))
        return partial_counts.groupBy("host", "stretch").agg(*sums)

    totals = sum_counts(
        reduce(DataFrame.unionByName, map(count_batch, _split_shuffle_passes(shards)))
    )
    host_sizes = (
        totals.where("stretch IS NULL")
        .withColumnRenamed("count", "pages")
        .drop("stretch")
    )
    return (
        totals.where("stretch IS NOT NULL")
        .drop("unreported")
        .join(host_sizes, "host")
        .where(col("count") + col("unreported") >= _min_repeat_count(boilerplate))
        .groupBy("host", "pages")
        .agg(sort_array(collect_list("stretch")).alias("stretches"))
    )


def _count_host_repeats(
    distinct_pages: DataFrame, candidates: DataFrame, boilerplate: BoilerplateConfig
) -> DataFrame:
    """Return each host's ``pages`` and exact ``counts`` for the shingles that meet the threshold."""

    def match_candidates(lines: bytes, stretches: list[int]) -> np.ndarray:
        known = np.array(stretches)
        shingles = _extract_shingles(lines, boilerplate.stretch_words)
        return np.unique(
            shingles[known.take(known.searchsorted(shingles), mode="clip") == shingles]
        )

    matches = apply_arrow_udf(match_candidates, "array<bigint>", "lines", "stretches")
    return (
        distinct_pages.join(candidates, "host")
        .select("host", "pages", explode(matches).alias("stretch"))
        .groupBy("host", "pages", "stretch")
        .count()
        .where(col("count") >= _min_repeat_count(boilerplate))
        .groupBy("host", "pages")
        .agg(*_collect_repeats())
    )


def _with_page_repeats(
    pages_with_counts: DataFrame,
    unmarked_pages: DataFrame,
    distinct_pages: DataFrame,
    boilerplate: BoilerplateConfig,
) -> DataFrame:
    """Attach to each unmarked page all its shingles that occur on at least ``repeated_pages`` pages.

    The ``repeated`` fraction does not apply here. A large host has too many such shingles to fit in
    one row, so they are exploded to one row each for counting and joining.
    """
    min_count = max(boilerplate.repeated_pages, 2)

    def extract_distinct_shingles(lines: bytes) -> np.ndarray:
        return np.unique(_extract_shingles(lines, boilerplate.stretch_words))

    shingle = explode(
        apply_arrow_udf(extract_distinct_shingles, "array<bigint>", "lines")
    ).alias("stretch")
    large_hosts = materialize_lookup(
        distinct_pages.groupBy("host")
        .agg(count("*").alias("pages"))
        .where(_min_repeat_count(boilerplate) > min_count)
        .join(unmarked_pages.select("host").distinct(), "host")
    )
    shingle_counts = materialize_lookup(
        distinct_pages.join(large_hosts, "host")
        .select("host", shingle)
        .groupBy("host", "stretch")
        .count()
        .where(col("count") >= min_count)
    )
    page_repeats = materialize(
        unmarked_pages.join(large_hosts, "host")
        .select("host", "page", "pages", shingle)
        .join(shingle_counts, ["host", "stretch"])
        .groupBy("host", "page")
        .agg(struct(*_collect_repeats(), F.max("pages").alias("pages")).alias("own"))
    )
    overrides = {
        name: coalesce(f"own.{name}", name) for name in ("stretches", "counts", "pages")
    }
    keyed_pages = pages_with_counts.withColumn("page", _page_key())
    return keyed_pages.join(page_repeats, ["host", "page"], "left").withColumns(
        overrides
    )


def _min_repeat_count(boilerplate: BoilerplateConfig) -> Column:
    return greatest(col("pages") * boilerplate.repeated, lit(2))


def _collect_repeats() -> tuple[Column, Column]:
    repeats = sort_array(collect_set(struct("stretch", "count")))
    return repeats["stretch"].alias("stretches"), repeats["count"].alias("counts")


def _serialize_blocks(blocks: list[Block], shingle_size: int) -> bytes:
    """Serialize one block per line, padding short ones to a full shingle with their tag path hash."""
    return "\n".join(
        " ".join(block.words)
        + f" \t{block.element.path:x}" * (shingle_size - len(block.words))
        for block in blocks
    ).encode()


@dataclass(frozen=True)
class _Stream:
    """A page's hashed tokens, with the start offsets of its blocks and shingles."""

    tokens: np.ndarray
    block_starts: list[int]
    stretch_starts: np.ndarray

    @staticmethod
    def of(lines: bytes, shingle_size: int) -> "_Stream":
        tokens = []
        block_starts = []
        start_mask = bytearray()
        for line in lines.split(b"\n"):
            words = line.split(b" ")
            block_starts.append(len(tokens))
            tokens += map(xxhash.xxh64_intdigest, words)
            start_mask += b"\1" * (len(words) - shingle_size + 1) + b"\0" * (
                shingle_size - 1
            )
        return _Stream(
            np.array(tokens, np.uint64), block_starts, np.flatnonzero(start_mask)
        )


def _hash_shingles(
    tokens: np.ndarray, starts: np.ndarray, shingle_size: int
) -> np.ndarray:
    weights = np.full(shingle_size, HASH_MULTIPLIER).cumprod()
    return np.convolve(tokens, weights, "valid")[starts].view(np.int64)


def _extract_shingles(lines: bytes, shingle_size: int) -> np.ndarray:
    stream = _Stream.of(lines, shingle_size)
    return _hash_shingles(stream.tokens, stream.stretch_starts, shingle_size)


def _count_shard_repeats(
    pages: pa.ChunkedArray, shingle_size: int, min_count: int
) -> tuple[list[int], list[int]]:
    """Return the hashes and page counts of shingles that occur on at least ``min_count`` pages."""
    streams = [_Stream.of(lines, shingle_size) for lines in values_of(pages)]
    if len(streams) < min_count:
        return [], []
    tokens = np.concatenate([stream.tokens for stream in streams])
    stream_ids, offset = np.full(len(tokens), -1), 0
    for stream_id, stream in enumerate(streams):
        stream_ids[offset + stream.stretch_starts] = stream_id
        offset += len(stream.tokens)
    starts, counts = find_shared_shingles(tokens, stream_ids, shingle_size, min_count)
    return _hash_shingles(tokens, starts, shingle_size).tolist(), counts.tolist()


def _extract_page_text(
    boilerplate: BoilerplateConfig,
    page: str,
    stretches: list[int] | None,
    counts: list[int] | None,
    pages: int | None,
) -> str:
    blocks = [block for block in split_blocks(page) if not block.furniture]
    if not blocks:
        return ""
    pages, shingle_size = pages or 1, boilerplate.stretch_words
    coverages = _compute_coverage_counts(blocks, stretches, counts, shingle_size)
    template_threshold = max(boilerplate.template * pages, boilerplate.template_pages)
    adjusted_coverages = _discount_page_variants(
        blocks, coverages, pages, boilerplate.repeated * pages
    )
    return " ".join(
        word
        for i in _select_article_blocks(blocks, adjusted_coverages, pages)
        for word in _get_uncovered_words(
            blocks[i].words, coverages[i] >= template_threshold, shingle_size
        )
    )


def _compute_coverage_counts(
    blocks: list[Block],
    stretches: list[int] | None,
    counts: list[int] | None,
    shingle_size: int,
) -> list[np.ndarray]:
    """Return, for each word of each block, the highest page count of any shingle covering it."""
    stream = _Stream.of(_serialize_blocks(blocks, shingle_size), shingle_size)
    coverage = np.zeros(len(stream.tokens), np.int64)
    if stretches:
        known = np.array(stretches)
        shingles = _hash_shingles(stream.tokens, stream.stretch_starts, shingle_size)
        indices = np.minimum(known.searchsorted(shingles), len(known) - 1)
        is_match = known[indices] == shingles
        covered_positions = stream.stretch_starts[is_match, None] + np.arange(
            shingle_size
        )
        np.maximum.at(
            coverage, covered_positions, np.array(counts)[indices[is_match], None]
        )
    return [
        coverage[start : start + len(block.words)]
        for start, block in zip(stream.block_starts, blocks, strict=True)
    ]


def _discount_page_variants(
    blocks: list[Block], coverages: list[np.ndarray], pages: int, threshold: float
) -> list[np.ndarray]:
    """Zero out counts below ``threshold`` that are explained by near-duplicates of this article.

    The number of near-duplicates is bounded by the page count of the title and by the median page
    count of the words in the article body.
    """
    counts = np.concatenate(coverages)
    if not counts[counts < threshold].any():
        return coverages
    containers = {
        i: _get_container(b.element) for i, b in enumerate(blocks) if not b.mostly_links
    }
    if not containers:
        return coverages
    core = _select_best_container(
        containers, blocks, [cov * (cov >= threshold) for cov in coverages], pages
    )
    body_counts = np.concatenate(
        [coverages[i] for i, container in containers.items() if container is core]
    )
    title_counts = (
        coverages[i].min() for i in containers if blocks[i].element.name == "h1"
    )
    max_variants = min([np.median(body_counts), *title_counts])
    return [cov * ((cov >= threshold) | (cov > max_variants)) for cov in coverages]


def _find_content_scopes(prose_blocks: Iterable[Block]) -> set[Element]:
    """Return the blocks' ``<article>`` scopes, falling back to any other content scopes."""
    scopes = {block.element.scope for block in prose_blocks} - {None}
    return {scope for scope in scopes if scope.name == "article"} or scopes


def _select_article_blocks(
    blocks: list[Block], coverages: list[np.ndarray], pages: int
) -> list[int]:
    """Return the block indices of the best content scope, falling back to the best unique run."""
    prose_indices = [i for i, block in enumerate(blocks) if not block.mostly_links]
    scopes = _find_content_scopes(blocks[i] for i in prose_indices)
    if len(scopes) > 1:
        block_scopes = {
            i: blocks[i].element.scope
            for i in prose_indices
            if blocks[i].element.scope in scopes
        }
        scopes = {_select_best_container(block_scopes, blocks, coverages, pages)}
    if scopes:
        selected = (
            i for i, block in enumerate(blocks) if block.element.scope in scopes
        )
    elif prose_indices:
        containers = {i: _get_container(blocks[i].element) for i in prose_indices}
        selected = _expand_core_blocks(
            _select_best_container(containers, blocks, coverages, pages),
            blocks,
            coverages,
        )
    else:
        return []
    return [
        i
        for i in selected
        if not blocks[i].mostly_links or blocks[i].element.name in _TEXT_TAGS
    ]


def _get_container(element: Element) -> Element:
    """Return the element or its nearest ancestor that is not a text or text-grouping element."""
    while element.name in _TEXT_TAGS or element.name in _TEXT_GROUP_TAGS:
        element = element.parent
    return element


def _is_repeated(coverage: np.ndarray) -> bool:
    return np.count_nonzero(coverage) >= _REPEATED_BLOCK_RATIO * len(coverage)


def _select_best_container(
    containers: dict[int, Element],
    blocks: list[Block],
    coverages: list[np.ndarray],
    pages: int,
) -> Element:
    """Return the container with the most non-repeated text.

    The container of the lead paragraph, which follows the page's own title, gets a score boost.
    """
    scores = Counter()
    for i, container in containers.items():
        scores[container] += (1 - coverages[i] / (pages + 0.01)).sum()
    unique_indices = (i for i in containers if not _is_repeated(coverages[i]))
    from_title = dropwhile(lambda i: blocks[i].element.name != "h1", unique_indices)
    for lead_index in islice(
        (i for i in from_title if len(blocks[i].words) > _TITLE_WORDS), 1
    ):
        scores[containers[lead_index]] *= _LEAD_WEIGHT
    return max(scores, key=scores.get)


def _expand_core_blocks(
    core: Element, blocks: list[Block], coverages: list[np.ndarray]
) -> list[int]:
    """Return the indices of the blocks in ``core`` and of surrounding blocks that continue it.

    A non-repeated block is added if it has the same tag and class path as a core block, is sibling
    text of ``core``, or is an ``h1``. A repeated heading, such as "Readers say", starts another
    section of the page and stops the expansion.
    """
    core_indices = [i for i, block in enumerate(blocks) if core.holds(block.element)]
    style_hashes = {blocks[i].element.look for i in core_indices}

    def expand(indices: Iterable[int]) -> Iterator[int]:
        for i in indices:
            element = blocks[i].element
            if _is_repeated(coverages[i]):
                if element.name in _HEADING_TAGS:
                    return
            elif (
                element.look in style_hashes
                or _get_container(element) is core.parent
                or element.name == "h1"
            ):
                yield i

    before = reversed(range(core_indices[0]))
    after = range(core_indices[-1] + 1, len(blocks))
    return sorted([*expand(before), *core_indices, *expand(after)])


def _get_uncovered_words(
    words: list[str], covered_mask: np.ndarray, shingle_size: int
) -> list[str]:
    """Return the words not covered by boilerplate.

    In a mostly covered block, runs shorter than a shingle are also dropped, since they are just
    values substituted into the template.
    """
    if not covered_mask.any():
        return words
    min_run_length = shingle_size if covered_mask.mean() >= _REPEATED_BLOCK_RATIO else 1
    runs = groupby(
        zip(covered_mask.tolist(), words, strict=True), key=lambda pair: pair[0]
    )
    uncovered_runs = (
        [word for _, word in run] for is_covered, run in runs if not is_covered
    )
    return [
        word for run in uncovered_runs if len(run) >= min_run_length for word in run
    ]
