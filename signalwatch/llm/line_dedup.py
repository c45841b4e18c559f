"""Exact and near-duplicate line removal across a corpus.

Exact duplicates are reduced to their first occurrence. MinHash LSH groups similar lines into
buckets, candidate pairs are verified with exact Jaccard similarity, and union-find clusters the
matches so that one line is kept per connected component.

To avoid generating all pairs in a bucket, each line is first compared with its bucket's leader,
which merges most near-duplicates. A second, exact pass compares only the lines of a bucket that
are still in different components, prefiltering on shingle bitmaps. This pass is quadratic for
groups of similar lines that fall below the threshold, so it is split into tiles and emits only
the pairs that could match.

The default implementation uses only DataFrame operations. ``ArrowShingleSimilarity`` hashes the
shingles with numpy instead, which cuts CPU time by about a third.

Lines and shingles are identified by 64-bit hashes. With 10**11 distinct lines, about one in 10**8
has a hash collision.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from signalwatch.llm.components import find_component_roots, with_roots
from signalwatch.llm.corpus import document_key, whole_text
from signalwatch.llm.minhash import AGGREGATION_SETTINGS, ShingleSimilarity
from signalwatch.llm.staging import materialize, materialize_lookup, estimate_task_count
from signalwatch.tuning import computed_once

_TRIM_CHARS = " \t\x0b\x0c\r"
_POSITION_COLUMNS = ("doc_id", "line_no", "text_hash")
_RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")

# Task sizing estimates, in narrow-row equivalents: cost per line of text and lines per document.
_LINE_WEIGHT = 4
_TYPICAL_LINE_COUNT = 20

# Buckets of roughly this size or more are hot, detected by sampling one line in ``_PROBE_STRIDE``.
_HOT_BUCKET_SIZE = 1024
_PROBE_STRIDE = 256


def deduplicate_lines(
    documents: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    tile_lines: int = 256,
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus.

    Text is split on line feeds, and lines are trimmed for comparison. Each connected component
    keeps the line with the smallest ``doc_id`` and line number, so duplicates within a document
    are removed too. Blank lines are always kept. ``tile_lines`` limits the number of lines on each
    side of a comparison task and does not affect the result.

    Returns ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_removed``,
    followed by any other input columns whose names do not conflict. Every input row produces one
    output row, even if no text remains, and empty input produces empty output. Null text stays
    null and, like an empty string, counts as one blank line. There is no limit on text or line
    length. Null ids sort first. Rows with the same id and text are treated as one document and get
    the same result; different texts with the same id are distinguished and ordered by their hash.
    """
    occurrences = _explode_lines(documents)
    positions = occurrences.groupBy("node").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("place")
    )
    positions = materialize(
        positions.coalesce(estimate_task_count(documents.count() * _TYPICAL_LINE_COUNT))
    )
    line_count = positions.count()
    buckets = similarity.buckets(occurrences, "node", "line")
    buckets = materialize(
        buckets.coalesce(estimate_task_count(line_count * _LINE_WEIGHT)),
        AGGREGATION_SETTINGS,
    )

    members = materialize(
        _find_shared_buckets(buckets, estimate_task_count(line_count))
    )
    tasks = estimate_task_count(members.count() * _LINE_WEIGHT)
    candidates = members.groupBy("node").agg(F.sum("size").alias("company"))
    candidates = materialize_lookup(candidates.coalesce(tasks))
    texts = (
        occurrences.join(candidates, "node", "left_semi")
        .select("node", "line")
        .distinct()
    )
    texts = materialize(texts.coalesce(tasks))
    followers = materialize(_assign_bucket_leaders(members, candidates, tasks))
    roots = _LineClusterer(texts, similarity, tile_lines, tasks).components(followers)
    return _rebuild_documents(
        documents,
        _find_first_occurrences(positions, materialize(roots.coalesce(tasks))),
    )


def _split_lines() -> Column:
    return split(whole_text(), "\n")


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace only where present, since trimming a character set is slow."""
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _TRIM_CHARS)
    )
    return when(needs_trim, btrim(line, lit(_TRIM_CHARS))).otherwise(line)


def _is_blank(line: Column) -> Column:
    return (line < "!") & (_trim_line(line) == "")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its position and its hash as ``node``."""
    return (
        documents.select("doc_id", "text")
        .transform(computed_once, "document", document_key())
        .select("document.*", posexplode(_split_lines()).alias("line_no", "line"))
        .transform(computed_once, "line", _trim_line(col("line")))
        .where(col("line") != "")
        .withColumn("node", xxhash64("line"))
    )


def _find_shared_buckets(lines: DataFrame, tasks: int) -> DataFrame:
    """Return ``bucket``, ``node`` and ``size`` for all buckets that contain more than one line.

    A single shuffle co-locates the lines of each bucket. Hot buckets are salted to avoid skew and
    all their lines are kept. Their size is an estimate, which only affects leader selection.
    """
    entries = lines.select("node", explode("buckets").alias("bucket"))
    hot_buckets = (
        entries.where(col("node") % _PROBE_STRIDE == 0)
        .groupBy("bucket")
        .agg((count("*") * _PROBE_STRIDE).alias("crowd"))
        .where(col("crowd") >= _HOT_BUCKET_SIZE)
    )
    entries = entries.join(
        materialize_lookup(hot_buckets.coalesce(tasks)), "bucket", "left"
    )
    # Spark sorts much faster on one numeric key than on two.
    salted_key = when(isnull("crowd"), col("bucket")).otherwise(
        xxhash64("bucket", "node")
    )
    size = coalesce("crowd", count("*").over(Window.partitionBy(salted_key))).alias(
        "size"
    )
    return entries.select("bucket", "node", size).where(col("size") > 1).coalesce(tasks)


def _assign_bucket_leaders(
    members: DataFrame, candidates: DataFrame, tasks: int
) -> DataFrame:
    """Pair each non-leader ``node`` in a ``bucket`` with that bucket's ``leader``.

    The leader is the line with the largest total bucket size (``company``). In a group of
    near-duplicates, this is the original or the line closest to it.
    """
    leader = max_by("node", struct("company", "node")).alias("leader")
    leaders = (
        members.join(candidates, "node").groupBy("bucket").agg(leader).coalesce(tasks)
    )
    with_leaders = members.drop("size").join(leaders, "bucket")
    return with_leaders.where(col("node") != col("leader")).coalesce(tasks)


class _LineClusterer:
    """Clusters lines that share LSH buckets into connected components by text similarity."""

    def __init__(
        self,
        texts: DataFrame,
        similarity: ShingleSimilarity,
        tile_lines: int,
        tasks: int,
    ) -> None:
        self._texts, self._similarity = texts, similarity
        self._tile_lines, self._tasks = tile_lines, tasks
        bitmaps = similarity.bitmaps(texts, "node", "line")
        self._bitmaps = materialize(bitmaps.coalesce(tasks), AGGREGATION_SETTINGS)

    def components(self, followers: DataFrame) -> DataFrame:
        """Return the component ``root`` of each ``node``, using all matches within each bucket."""
        first_roots = self._united(self._leader_pairs(followers))
        rooted = self._staged(with_roots(followers.drop("leader"), first_roots))
        merged = self._united(self._stray_pairs(self._open_buckets(rooted)))
        nodes = with_roots(self._texts.select("node"), first_roots).toDF(
            "node", "first_root"
        )
        return with_roots(nodes.coalesce(self._tasks), merged, "first_root").select(
            "node", "root"
        )

    def _staged(self, df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(self._tasks))

    def _united(self, pairs: DataFrame) -> DataFrame:
        """Merge each line's ``root`` with the ``other_root`` of one matching line per ``attempt``.

        Candidates are checked in order of bitmap distance, stopping at the first match.
        """
        other_texts = self._texts.toDF("other_node", "text")
        candidate = struct("distance", col("other_root").alias("id"), "text")
        candidate_groups = (
            pairs.join(other_texts, "other_node")
            .coalesce(self._tasks)
            .groupBy("node", "root", "attempt")
            .agg(sort_array(collect_list(candidate)).alias("partners"))
            .coalesce(self._tasks)
            .join(self._texts, "node")
            .coalesce(self._tasks)
        )
        matches = self._similarity.first_alike(candidate_groups, "line", "partners")
        return find_component_roots(
            matches.select("root", "partner").dropna(), self._tasks
        )

    def _leader_pairs(self, followers: DataFrame) -> DataFrame:
        """Generate candidate pairs between each line and the leaders of its buckets."""
        leader = col("other_node")
        pairs = (
            followers.select("node", col("leader").alias("other_node"))
            .distinct()
            .coalesce(self._tasks)
            .join(self._bitmaps, "node")
            .coalesce(self._tasks)
            .join(_as_join_right_side(self._bitmaps), "other_node")
        )
        return self._similarity.unless_unlike(pairs).withColumns(
            {"root": col("node"), "other_root": leader, "attempt": leader}
        )

    def _open_buckets(self, rooted: DataFrame) -> DataFrame:
        """Return the lines in buckets that span multiple components.

        Lines outside their bucket's largest component are flagged as ``stray``. Any pair that
        could still merge two components includes at least one such line.
        """
        bucket_stats = (
            rooted.groupBy("bucket", "root")
            .count()
            .coalesce(self._tasks)
            .groupBy("bucket")
            .agg(
                F.sum("count").alias("size"),
                F.max(struct("count", "root")).alias("largest"),
            )
            .withColumn("strays", col("size") - col("largest.count"))
            .where(col("strays") > 0)
            .coalesce(self._tasks)
        )
        is_stray = (col("root") != col("largest.root")).alias("stray")
        lines = rooted.join(bucket_stats, "bucket").select(
            *rooted.columns, is_stray, "size", "strays"
        )
        node_buckets = collect_list("bucket").over(Window.partitionBy("node"))
        lines = lines.coalesce(self._tasks).withColumn("buckets", node_buckets)
        return self._staged(lines.join(self._bitmaps, "node"))

    def _stray_pairs(self, lines: DataFrame) -> DataFrame:
        """Pair ``stray`` lines with the other components in their buckets, in bounded tiles."""
        tile_keys = ["bucket", "strays_part", "size_part"]

        def count_tiles(count_col: str) -> Column:
            return ceil(col(count_col) / self._tile_lines)

        def assign_tiles(df: DataFrame, split_dim: str, replica_dim: str) -> DataFrame:
            return (
                df.withColumn(
                    f"{split_dim}_part", pmod("node", count_tiles(split_dim)) + 1
                )
                .withColumn(
                    f"{replica_dim}_part",
                    explode(sequence(lit(1), count_tiles(replica_dim))),
                )
                .select(*tile_keys, "node", "root", "stray", "buckets", "count", "bits")
            )

        left = assign_tiles(lines.where("stray"), "strays", "size")
        right = _as_join_right_side(assign_tiles(lines, "size", "strays"), *tile_keys)
        is_cross_component = ~col("other_stray") | (col("root") < col("other_root"))
        first_shared_bucket = array_min(array_intersect("buckets", "other_buckets"))
        pairs = left.join(right, tile_keys).where(
            is_cross_component & (col("bucket") == first_shared_bucket)
        )
        attempt_key = struct("other_root", "size_part")
        return self._similarity.unless_unlike(pairs).withColumn("attempt", attempt_key)


def _as_join_right_side(lines: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix non-key columns with ``other_`` and hint a sort-merge join.

    Spark underestimates the size of this side and must not broadcast it.
    """
    names = (name if name in join_keys else f"other_{name}" for name in lines.columns)
    return lines.toDF(*names).hint("merge")


def _find_first_occurrences(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each component's earliest position (``place``). Lines with no root are singletons."""
    # Spark would infer this filter for only one of the two branches and shuffle the lines twice.
    lines = lines.select("node", "place").where(isnotnull("node"))
    joined = lines.join(roots.hint("shuffle_hash"), "node", "left")
    first_per_root = (
        joined.where(col("root").isNotNull()).groupBy("root").agg(F.min("place"))
    )
    return (
        joined.where(col("root").isNull())
        .select("place")
        .union(first_per_root.drop("root"))
    )


def _rebuild_documents(documents: DataFrame, positions: DataFrame) -> DataFrame:
    """Rebuild each document from its blank lines and the lines at the given positions."""
    retained_lines = (
        positions.groupBy("place.doc_id", "place.text_hash")
        .agg(collect_list("place.line_no").alias("kept"))
        .select(struct("doc_id", "text_hash").alias("document"), "kept")
    )
    passthrough = documents.drop(*_RESULT_COLUMNS)
    keyed_documents = documents.select(
        document_key().alias("document"),
        "text",
        struct(passthrough["*"]).alias("others"),
    )
    blank_indices = array_compact(
        transform("lines", lambda line, i: when(_is_blank(line), i))
    )
    retained_indices = sort_array(concat(coalesce("kept", array()), blank_indices))
    removed_count = F.size("lines") - F.size("staying")
    deduped_text = array_join(transform("staying", lambda i: get("lines", i)), "\n")
    return (
        keyed_documents.join(retained_lines.hint("shuffle_hash"), "document", "left")
        .withColumn("lines", _split_lines())
        .withColumn("staying", retained_indices)
        .select(
            "document.doc_id",
            when(removed_count > 0, deduped_text).otherwise(col("text")).alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            removed_count.cast("long").alias("n_removed"),
            "others.*",
        )
    )
