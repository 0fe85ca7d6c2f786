"""Deduplicate lines across a corpus, removing exact and near duplicates of earlier lines.

Near duplicates are found with a segment-partition join (Li et al., "Pass-Join", 2011). If a line is
split into k + 1 segments, any line within k edits contains one of them unchanged, near its original
offset. Longer lines have a higher edit threshold and more segments. The join runs on hashes only, and
edit distance is verified only for lines that share one. Skewed groups, such as templated lines that
all share a segment, are split by their remaining text and then into tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_size,
    arrow_udf,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    make_valid_utf8,
    nvl,
    pmod,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ringwright.llm import arrays
from ringwright.llm.documents import DOCUMENT_KEY, select_keyed_rows, select_keyed_texts
from ringwright.llm.edit_distance import EditVerifier
from ringwright.llm.line_pages import (
    POSITION,
    materialize_line_pages,
    get_exact_duplicates,
    line_lengths,
    join_lines_with_entries,
    unpack_page,
)
from ringwright.llm.segments import find_segment_groups
from ringwright.llm.tiles import (
    MAX_STRIP_ROWS,
    STRIP_BYTES,
    in_tiles,
    strip_count,
    rebatch_by_tile,
)
from ringwright.operators.skew import balanced_join, hot_keys_from_counts, is_small
from ringwright.sources.scratch import materialize, materialize_with_cleanup

PAIRS_PER_BATCH = 250_000
# Size limit for a batch of tiles verified together, including each line's character lookup tables.
BYTES_AT_ONCE = 24 * 1024**2
# Large corpora are joined and verified in multiple passes to limit the probes or tiles on disk at a time.
CHARS_PER_TURN = 100_000_000
MAX_PASSES = 2

_TABLE_BYTES = 800
_LENGTH_CLASS_GROWTH = 1.15
_MIN_SUBSEGMENT_WIDTH = 6
_NOT_BLANK = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class _SegmentJoin:
    max_edits: int
    min_chars: int
    chars_per_edit: int

    def limit(self, length: Column) -> Column:
        """Return the edit distance threshold for a pair whose longer line has this length."""
        return greatest(lit(self.max_edits), floor(length / self.chars_per_edit))

    def _length_class(self, length: Column) -> Column:
        """Return the length class, which determines segmentation. Near duplicates are at most one class apart."""
        return floor(log(self._growth, length + self._slack))

    @property
    def _growth(self) -> float:
        return max(_LENGTH_CLASS_GROWTH, 1 + 2 / (self.chars_per_edit - 1))

    @property
    def _slack(self) -> float:
        return (self.max_edits + 1) / (self._growth - 1)

    def cuts(self, lines: DataFrame) -> DataFrame:
        """Return each line's segmentation for its own length class and any lower class it could match.

        A line probes only in its own class.
        """
        length = col("length")
        length_class = col("kind")
        own_class = self._length_class(length)
        min_class = self._length_class(length - self.limit(length))
        min_length = greatest(
            lit(self.min_chars), floor(F.pow(self._growth, length_class) - self._slack)
        )
        # Segments are narrowest at the class's minimum length, or at the first length that needs an extra segment.
        num_segments = self.limit(min_length) + 1
        width = floor(
            least(
                min_length / num_segments,
                num_segments * self.chars_per_edit / (num_segments + 1),
            )
        )
        max_match_length = length + floor(length / (self.chars_per_edit - 1))
        probed = when(
            length_class == own_class, self.limit(max_match_length) + 1
        ).otherwise(0)
        by_class = lines.filter(length >= self.min_chars).withColumn(
            "kind", explode(sequence(min_class, own_class))
        )
        return by_class.withColumns(
            {"width": width, "segments": self.limit(length) + 1, "probed": probed}
        )

    def letter_class_hashes(self, lines: pa.Array) -> pa.ListArray:
        """Partition each line's characters into classes and hash each class's subsequence.

        An edit affects at most two classes, so ``max_edits`` edits leave at least one class unchanged.
        Near duplicates therefore share at least one hash, and each hash samples the whole line.
        """
        num_classes = 2 * self.max_edits + 1
        code_points = arrays.code_points("".join(lines.to_pylist()))
        bucket_ids = (
            arrays.parent_indices(pc.utf8_length(lines).to_numpy()) * num_classes
            + code_points % num_classes
        )
        sizes = (
            np.bincount(bucket_ids, minlength=len(lines) * num_classes)
            * code_points.itemsize
        )
        by_class = code_points[np.argsort(bucket_ids, kind="stable")].view(np.uint8)
        hashes = arrays.span_hashes(
            by_class, arrays.counts_to_offsets(sizes)[:-1], sizes
        )
        return arrays.list_array(
            hashes.view(np.int64), np.full(len(lines), num_classes)
        )

    def _have_close_predecessor(
        self, rows: pa.RecordBatch, tile_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the lines that are near duplicates of an earlier line in the same tile.

        Each line is compared with its predecessors in rounds of increasing size and exits early on
        a match, so a large cluster of near duplicates needs few comparisons.
        """
        verifier = EditVerifier(
            rows["line"].to_pylist(), self.max_edits, self.chars_per_edit
        )
        line_id = rows["line_id"].to_numpy()
        side = rows["side"].to_numpy()
        is_segment = rows["is_segment"].to_numpy(zero_copy_only=False)
        rank = arrays.ranges(0, tile_sizes)
        is_duplicate = np.zeros(len(rows), bool)
        num_compared = 0
        while len(pending := np.flatnonzero(~is_duplicate & (rank > num_compared))):
            counts = np.minimum(rank[pending] - num_compared, 3 * num_compared + 8)
            for chunk in arrays.slices(counts, PAIRS_PER_BATCH):
                later = np.repeat(pending[chunk], counts[chunk])
                earlier = arrays.ranges(
                    pending[chunk] - rank[pending[chunk]] + num_compared, counts[chunk]
                )
                is_candidate = (side[later] + side[earlier] == 0) & (
                    is_segment[later] | is_segment[earlier]
                )
                is_candidate &= line_id[later] != line_id[earlier]
                is_duplicate[
                    later[is_candidate][
                        verifier.are_close(later[is_candidate], earlier[is_candidate])
                    ]
                ] = True
            num_compared += 3 * num_compared + 8
        return is_duplicate

    def near_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the positions of near duplicates of earlier lines in sorted tiles, once per matching tile."""
        for rows, tile_sizes in _batch_tiles(batches):
            yield rows.select(POSITION).filter(
                self._have_close_predecessor(rows, tile_sizes)
            )


def _batch_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-limited batches of whole tiles, with the tile sizes, to amortize the verifier's per-step overhead."""
    buffer, tile_sizes, buffered_bytes = [], [], 0

    def flush() -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(buffer), np.concatenate(tile_sizes)
        del buffer[:], tile_sizes[:]
        return combined

    for rows, offsets in rebatch_by_tile(batches, ["key"]):
        tile_bytes = np.diff(
            arrays.get_bytes_and_offsets(rows["line"])[1][offsets]
            + offsets * _TABLE_BYTES
        )
        for tiles in arrays.slices(tile_bytes, BYTES_AT_ONCE):
            if buffer and buffered_bytes + tile_bytes[tiles].sum() > BYTES_AT_ONCE:
                yield flush()
                buffered_bytes = 0
            buffer.append(rows[offsets[tiles.start] : offsets[tiles.stop]])
            tile_sizes.append(np.diff(offsets)[tiles])
            buffered_bytes += tile_bytes[tiles].sum()
    if buffer:
        yield flush()


def _is_not_blank(text: Column) -> Column:
    """Check that a text is not blank. The first byte is usually enough, which avoids decoding the text."""
    return (text >= "!") | text.rlike(_NOT_BLANK)


def _filter_shared_keys(entries: DataFrame) -> DataFrame:
    """Keep entries whose key is shared by a segment and another line, adding its ``lines`` and ``strips`` counts."""
    key_stats = entries.groupBy("key").agg(
        count("*").alias("lines"),
        F.max(when(col("is_segment"), col("length"))).alias("longest"),
    )
    strips = strip_count(col("lines"), col("longest")).alias("strips")
    shared_keys = materialize(
        key_stats.filter("lines > 1 AND longest IS NOT NULL").select(
            "key", "lines", strips
        ),
        "keys",
    )
    hot_keys = hot_keys_from_counts(shared_keys, ["key"], "lines")
    return balanced_join(entries, shared_keys, ["key"], hot=hot_keys)


def _drop_subsumed_groups(entries: DataFrame) -> DataFrame:
    """Drop candidate groups subsumed by another group. One cluster of near duplicates produces many of these.

    A line's primary group (``home``) is its largest single-strip group, where it is paired with every other line.
    """
    key = col("key")
    primary = col("home")
    is_single_strip = col("strips") == 1
    largest_group = F.max(when(is_single_strip, struct("lines", "key"))).over(
        Window.partitionBy("line_id")
    )
    window = Window.partitionBy(key, when(~is_single_strip, col("line_id")))
    is_subsumed = (
        is_single_strip
        & (primary != key)
        & (F.min(primary).over(window) == F.max(primary).over(window))
    )
    pruned = (
        entries.withColumn("home", largest_group["key"])
        .withColumn("is_nested", is_subsumed)
        .filter("NOT is_nested")
    )
    return pruned.withColumn("is_segment", col("is_segment") | primary.eqNullSafe(key))


def _common_prefix_length(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    return pa.array(
        (
            len(commonprefix(pair))
            for pair in zip(firsts.to_pylist(), seconds.to_pylist())
        ),
        pa.int32(),
    )


def _split_skewed_groups(skewed: DataFrame, segment_join: _SegmentJoin) -> DataFrame:
    """Split skewed groups using finer-grained keys, such that near duplicates still share at least one.

    Short lines are keyed by character class hashes. Longer lines are segmented again after stripping
    the group's common prefix and suffix, which do not affect edit distance.
    """

    def group_prefix_length(text: Column) -> Column:
        return arrow_udf(_common_prefix_length, "int")(F.min(text), F.max(text))

    group_stats = skewed.groupBy("key").agg(
        group_prefix_length(col("line")).alias("head"),
        group_prefix_length(reverse("line")).alias("tail"),
        F.min("length").alias("shortest"),
        F.sum("length").alias("chars"),
        count("*").alias("lines"),
        (segment_join.limit(F.max("length")) + 1).alias("segments"),
    )
    group_stats = materialize(
        group_stats.withColumn("width", expr("(shortest - head - tail) div segments")),
        "crowds",
    )
    is_short = col("segments") == segment_join.max_edits + 1
    can_resegment = ~is_short & (
        least("width", col("head") + col("tail")) >= _MIN_SUBSEGMENT_WIDTH
    )
    with_stats = balanced_join(
        skewed,
        group_stats,
        ["key"],
        hot=hot_keys_from_counts(group_stats, ["key"], "lines"),
    )

    hashes = posexplode(
        arrays.map_texts(
            "line", lambda: segment_join.letter_class_hashes, "array<bigint>"
        )
    )
    short_entries = (
        with_stats.filter(is_short)
        .select("*", hashes)
        .withColumn("key", xxhash64("key", "pos", "col"))
    )
    parts = [short_entries, with_stats.filter(~is_short & ~can_resegment)]
    if chars := group_stats.filter(can_resegment).agg(F.sum("chars")).first()[0]:
        stripped = expr("substr(line, head + 1, length - head - tail)")
        cuts = with_stats.filter(can_resegment).withColumns(
            {"line": stripped, "kind": col("key"), "probed": col("segments")}
        )
        cuts = cuts.select("line_id", "line", "kind", "width", "segments", "probed")
        groups = find_segment_groups(
            cuts.sortWithinPartitions("line_id"), chars
        ).withColumn("key", xxhash64("key"))
        lines = skewed.drop("key", "is_segment").dropDuplicates(["line_id"])
        parts.append(materialize(groups, "finer-groups").join(lines, "line_id"))
    return _filter_shared_keys(
        reduce(DataFrame.union, (part.select(skewed.columns) for part in parts))
    ).drop("lines")


def _expand_lines_by_segmentation(
    cuts: pa.RecordBatch, pages: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Unpack the pages and emit each line once per segmentation for its length."""
    lengths = cuts["length"].to_numpy()
    for lines in (unpack_page(page) for batch in pages for page in batch["lines"]):
        start, stop = (
            np.searchsorted(lengths, lines["length"].to_numpy(), side)
            for side in ("left", "right")
        )
        line_cuts, lines = cuts.take(arrays.ranges(start, stop - start)), lines.take(
            arrays.parent_indices(stop - start)
        )
        yield line_cuts.append_column("line_id", lines["line_id"]).append_column(
            "line", lines["line"]
        )


def _iter_candidate_groups(
    pages: DataFrame, cuts: pa.RecordBatch, chars: int
) -> Iterator[DataFrame]:
    """Yield materialized candidate groups for each range of length classes, reading only the relevant pages."""
    num_passes = min(chars // CHARS_PER_TURN + 1, MAX_PASSES)
    length_class = cuts["kind"].to_numpy()
    class_chars = np.bincount(length_class, cuts["chars"].to_numpy())
    pass_ids = (
        (class_chars.cumsum() - class_chars / 2) * num_passes // class_chars.sum()
    )[length_class]
    for pass_id in np.unique(pass_ids):
        pass_cuts = cuts.filter(pass_ids == pass_id)
        pass_pages = pages.filter(
            f"longest >= {pass_cuts['length'][0]} AND shortest <= {pass_cuts['length'][-1]}"
        ).select("lines")
        yield materialize(
            find_segment_groups(
                pass_pages,
                _total_probe_chars(pass_cuts),
                partial(_expand_lines_by_segmentation, pass_cuts),
            ),
            "groups",
        )


def _total_probe_chars(cuts: pa.RecordBatch) -> int:
    """Return the total length of the probing lines in ``cuts``, i.e. those in their own length class."""
    return int(cuts["chars"].to_numpy()[cuts["probed"].to_numpy() > 0].sum())


def _find_candidate_lines(
    pages: DataFrame, cuts: pa.RecordBatch, chars: int
) -> DataFrame:
    """Return the lines that share a candidate group with another line, with their ``entries`` in those groups.

    The few lines in skewed groups also have their text in ``crowded_line``, so it can be read without a full scan.
    """
    groups = reduce(DataFrame.union, _iter_candidate_groups(pages, cuts, chars))
    # Up to this length, strips are bounded by row count rather than bytes, so the length lookup can be skipped.
    length_threshold = STRIP_BYTES // MAX_STRIP_ROWS
    long_lines = line_lengths(pages.filter(col("longest") > length_threshold)).filter(
        col("length") > length_threshold
    )
    long_lines = materialize(long_lines, "long-lines")
    with_lengths = groups.join(long_lines, "line_id", "left").fillna(
        {"length": length_threshold}
    )
    entries = _drop_subsumed_groups(_filter_shared_keys(with_lengths))
    lines = join_lines_with_entries(
        pages, entries.select("line_id", "key", "is_segment", "strips")
    )
    return lines.withColumn(
        "crowded_line", when(array_max("entries.strips") > 1, col("line"))
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, chars: int, segment_join: _SegmentJoin
) -> DataFrame:
    """Return the positions of materialized candidates that are near duplicates of an earlier line.

    A position may appear more than once. Each line is replicated into all of its tiles. Whatever the
    replication factor, a pass shuffles about ``chars`` characters, the total length of all lines.
    """

    def explode_entries(line_col: str) -> DataFrame:
        lines = candidates.filter(isnotnull(line_col))
        return lines.select(
            *POSITION,
            "line_id",
            col(line_col).alias("line"),
            "length",
            inline("entries"),
        )

    entries, skewed = explode_entries("line").filter("strips = 1"), explode_entries(
        "crowded_line"
    ).filter("strips > 1").drop("strips")
    if not skewed.isEmpty():
        entries = entries.unionByName(
            materialize(
                _split_skewed_groups(
                    materialize(skewed, "crowded-lines"), segment_join
                ),
                "split",
            )
        )
    replicated_chars = (
        entries.agg(F.sum(col("length").cast("bigint") * col("strips"))).first()[0] or 0
    )
    num_passes = replicated_chars // max(chars, CHARS_PER_TURN) + 1
    entries_by_pass = (
        entries.filter(pmod("key", lit(num_passes)) == pass_id).drop("length")
        for pass_id in range(num_passes)
    )
    tiled = (
        in_tiles(pass_entries, ["key"], "line_id", POSITION)
        for pass_entries in entries_by_pass
    )
    schema = candidates.select(POSITION).schema
    duplicates = (
        materialize(tiles.mapInArrow(segment_join.near_repeats, schema), "near-repeats")
        for tiles in tiled
    )
    return reduce(DataFrame.union, duplicates)


def _collect_removed_lines(marks: DataFrame) -> DataFrame:
    """Decode each document's bitmasks into ``removed_lines``, a sorted array of line numbers."""
    bitmasks = (
        marks.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, "word")
        .agg(bit_or("bits").alias("bits"))
    )
    set_bits = bitmasks.withColumn("bit", explode(lit(list(range(64))))).filter(
        "getbit(bits, bit) = 1"
    )
    line_numbers = collect_list((col("word") * 64 + col("bit")).cast("int"))
    return set_bits.groupBy(*DOCUMENT_KEY).agg(
        sort_array(line_numbers).alias("removed_lines")
    )


def _find_duplicate_lines(texts: DataFrame, segment_join: _SegmentJoin) -> DataFrame:
    """Return the line numbers of exact and near duplicates as ``removed_lines``, for each document that has any."""
    pages = materialize_line_pages(texts)
    # Segmentation depends only on line length, and the number of distinct lengths is O(sqrt(corpus size)).
    by_length = line_lengths(pages).groupBy("length")
    if not segment_join.max_edits or not len(
        cuts := segment_join.cuts(
            by_length.agg(F.sum("length").alias("chars"))
        ).toArrow()
    ):
        return _collect_removed_lines(get_exact_duplicates(pages))
    cuts = pa.concat_batches(cuts.to_batches()).sort_by("length")
    chars = _total_probe_chars(cuts)
    candidates = materialize_with_cleanup(
        texts.sparkSession,
        partial(_find_candidate_lines, pages, cuts, chars),
        "suspect-lines",
        "snappy",
    )
    near_duplicates = _find_near_duplicate_lines(candidates, chars, segment_join)
    bitmasks = near_duplicates.selectExpr(
        *DOCUMENT_KEY, "line_no div 64 AS word", "shiftleft(1L, line_no % 64) AS bits"
    )
    return _collect_removed_lines(get_exact_duplicates(pages).unionByName(bitmasks))


def _rebuild_text(lines: Column) -> Column:
    """Join a document's lines back into text, excluding its ``removed_lines``."""
    retained_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), "removed_lines"
    )
    return array_join(transform(retained_indices, lambda index: lines[index]), "\n")


def _clean_documents(documents: DataFrame, segment_join: _SegmentJoin) -> DataFrame:
    """Return each document as a ``row`` struct with deduplicated text, along with its ``removed_lines``."""
    if (
        not 0 <= segment_join.max_edits < segment_join.min_chars
        or segment_join.chars_per_edit < 2
    ):
        raise ValueError(
            "max_edits must be from 0 to below min_chars, and chars_per_edit at least 2"
        )
    texts = select_keyed_texts(documents).drop("doc_id")
    duplicates = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _find_duplicate_lines(texts, segment_join),
        "repeated-lines",
    )
    # Use a hash join to avoid sorting the texts.
    joined = select_keyed_rows(documents).join(
        duplicates if is_small(duplicates) else duplicates.hint("shuffle_hash"),
        DOCUMENT_KEY,
        "left",
    )
    # Split only texts that have lines to remove. Passing the lines through a lambda makes Spark split just once.
    unchanged_text = when(isnull("removed_lines"), array(make_valid_utf8("row.text")))
    text = explode(
        unchanged_text.otherwise(
            transform(array(split("row.text", "\n")), _rebuild_text)
        )
    )
    cleaned = joined.select(
        "row", text.alias("text"), nvl("removed_lines", array()).alias("removed_lines")
    )
    row = col("row").withField("text", col("text"))
    if n_chars_type := dict(documents.dtypes).get("n_chars"):
        new_length = when(
            size("removed_lines") > 0, F.length("text").cast(n_chars_type)
        )
        row = row.withField("n_chars", new_length.otherwise(col("row.n_chars")))
    return cleaned.withColumn("row", row)


def dedup_lines(
    documents: DataFrame,
    max_edits: int = 3,
    min_chars: int = 32,
    chars_per_edit: int = 20,
) -> DataFrame:
    """Return every row of ``documents`` with duplicate lines removed from its ``text``.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. A line is removed if it
    is an exact or near duplicate of any earlier line, even one that was itself removed. Two lines are
    near duplicates if both have at least ``min_chars`` code points and their Levenshtein distance is
    within the threshold: one edit per ``chars_per_edit`` code points of the longer line, or ``max_edits``,
    whichever is greater. With ``max_edits=0``, only exact duplicates are removed. Blank lines are always kept.

    Adds ``removed_lines``, the zero-based numbers of the removed lines, replacing any column of that
    name. If present, ``n_chars`` is recomputed for rows that had lines removed. All other columns pass
    through. Null text stays null, and empty input gives empty output. A null ``doc_id`` sorts last, different
    texts with the same id are ordered by hash, and rows with the same id and text get the same result.
    """
    row = col("row").withField("removed_lines", col("removed_lines"))
    cleaned = _clean_documents(
        documents, _SegmentJoin(max_edits, min_chars, chars_per_edit)
    )
    return cleaned.select(row.alias("row")).select("row.*")


def drop_duplicate_lines(
    documents: DataFrame,
    max_edits: int = 3,
    min_chars: int = 32,
    chars_per_edit: int = 20,
) -> DataFrame:
    """Like ``dedup_lines``, but return only the input columns and drop rows left blank by deduplication."""
    cleaned = _clean_documents(
        documents, _SegmentJoin(max_edits, min_chars, chars_per_edit)
    )
    return cleaned.filter(
        (size("removed_lines") == 0) | _is_not_blank(col("text"))
    ).select("row.*")
