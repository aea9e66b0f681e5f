"""Detect passages that are exact or near duplicates of text in an earlier document.

Each seed is joined to its first occurrence in the corpus, so the number of matches is linear rather
than quadratic in the number of copies. The matches between a document and a source are chained, and
each chain is aligned using only the surrounding pages of words. Full texts are never joined
pairwise.

A short seed may first occur in a document that contains only a fragment of the passage. When a seed
yields no passage, a second pass therefore reseeds every document containing it with passage-length
n-grams, whose first occurrence cannot be a fragment.

These two passes handle widely copied text cheaply, but edits can make both miss a passage. The
final pass uses all n-grams of a length short enough that any passage must retain many of them.
Where enough repeated n-grams occur close together, those outside the known passages are joined to
every earlier document that may also share the rest. Runtime is quadratic in the number of documents
that share much of a passage but not all of it. Most such pairs are pruned by word overlap before
alignment. Pairs are processed in batches, so disk usage does not grow with their number.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from spokeline.llm.bundles import (
    in_dense_shared_bigrams,
    bundle_anchors,
    filter_candidate_pairs,
)
from spokeline.llm.chaining import (
    Alignment,
    Anchor,
    align,
    align_through,
    build_anchors,
    chain_anchors,
    may_align,
)
from spokeline.llm.excerpts import (
    DOC,
    PAGE_WORDS,
    SOURCE,
    Excerpts,
    map_tiles,
    build_page_requests,
    assign_tiles,
)
from spokeline.llm.seeds import (
    SEED_COLUMNS,
    SeedThreshold,
    seeds_around,
    winnowed_seeds,
)
from spokeline.llm.shards import (
    annotate,
    as_bytes,
    lengths_to_offsets,
    flattened,
    ranges,
)
from spokeline.llm.shared_runs import find_dense_pages
from spokeline.llm.words import TokenizedTexts, merge_spans
from spokeline.operators.lookup import Measured, lookup, materialize, salted_join
from spokeline.storage import release_shuffles, scratch_tables, spill

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Extra pages of context on each side of a chain during alignment.
_CONTEXT_PAGES = 1
_MATCHES_PER_BATCH = 200_000
# Approximate on-disk size of one match and of one page of words.
_MATCH_BYTES, _PAGE_BYTES = 32, 4 * PAGE_WORDS
_MIN_STEP_BYTES = 128 << 20
# Fraction of seeds sampled to estimate the number of matches.
_PROBED = 0.05
# Shuffling an extra copy of a page for one mark costs about as much as comparing this many pairs.
_PAIRS_PER_MARK = 40
_CHAINS_SCHEMA = (
    "chains array<array<struct<start: int, source_start: int, length: int>>>"
)
_ALIGNMENT_SCHEMA = (
    "start int, end int, source_start int, source_end int, similarity double"
)


@dataclass(frozen=True)
class PassageFinder:
    """Find passages with at least ``min_words`` words and ``min_similarity`` to their source.

    A passage starts and ends on a word that matches its source. It is found regardless of how its
    edits are distributed or which documents contain parts of it. Boundaries maximise the alignment
    score, so a long unrelated middle section may be left in the text, as may an edge shorter than
    a seed, along with the edits that separate it from the passage.

    The first pass picks a seed of ``seed_words`` words in every window of
    ``seed_words + spacing - 1`` words. The final pass derives its seeds from ``min_words`` and
    ``min_similarity``, and compares pairs in batches that use about ``step_bytes`` of disk
    (by default, half the total text size).
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 8
    spacing: int = 16
    step_bytes: int | None = None

    def __post_init__(self):
        if self.min_words < self.seed_words + 2 * self.spacing:
            raise ValueError("Seeds this long and this far apart could miss a passage.")
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity has to be above 0 and at most 1.")

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Remove from each document the passages that also occur in one with a smaller id.

        Adds ``passages`` (sorted, see ``find``), ``n_words``, ``n_repeated`` (the number of words
        in passages) and ``clean_text`` (the text without them). Null and empty texts have no words
        and are unchanged. All rows are preserved, and existing columns with these names are
        overwritten.
        """
        duplicates = self._passages(docs)
        passage = struct(*duplicates.drop(*DOC).columns)
        by_doc = duplicates.groupBy(*DOC).agg(
            sort_array(collect_set(passage)).alias("passages")
        )
        rows = docs.drop("passages").select(struct("*").alias("document"), *_key())
        passages = coalesce("passages", array()).alias("passages")
        with_passages = lookup(rows, by_doc, DOC, "left").select("document.*", passages)
        output_schema = "n_words bigint, n_repeated bigint, clean_text string"
        return annotate(
            with_passages, ["text", "passages"], _remove_passages, output_schema
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per passage that a ``doc_id`` shares with a smaller ``source_id``.

        ``start``, ``end``, ``source_start`` and ``source_end`` are zero-based, end-exclusive
        offsets into the output of ``tokenize_words``. ``similarity`` is 1 minus the edits per word.
        Rows with the same id never match each other, and rows with a null id are skipped. Other
        columns are ignored, and empty input gives an empty result.
        """
        return self._passages(docs).drop("version").distinct()

    def _passages(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(*_key(), "text").dropna()
        passages = self._from_first_holders(texts)
        for batch in self._remaining(texts, passages):
            passages = passages.union(batch)
        return _drop_nested_passages(passages)

    def _from_first_holders(self, texts: DataFrame) -> DataFrame:
        with scratch_tables() as persist:
            winnow = partial(winnowed_seeds, self.seed_words, self.spacing)
            shared_seeds = _find_shared_seeds(
                annotate(texts, ["text"], winnow, SEED_COLUMNS), persist
            )
            chains = persist(
                self._chain(_match_first_occurrences(shared_seeds), self.seed_words)
            )
            passages = _materialise_passages(self._align(texts, chains))

            uncovered_by_doc = lookup(
                shared_seeds,
                _find_uncovered_seeds(shared_seeds, passages),
                ["seed"],
                "semi",
            ).groupBy(*DOC)
            to_reseed = lookup(
                texts, uncovered_by_doc.agg(collect_set("start").alias("cores")), DOC
            )
            reseed = partial(
                seeds_around, self.min_words, self.seed_words, self.spacing
            )
            long_seeds = _find_shared_seeds(
                annotate(to_reseed, ["text", "cores"], reseed, SEED_COLUMNS), persist
            )
            chains = persist(
                self._chain(_match_first_occurrences(long_seeds), self.min_words)
            )
            return passages.union(_materialise_passages(self._align(texts, chains)))

    def _remaining(self, texts: DataFrame, passages: DataFrame) -> Iterator[DataFrame]:
        """Yield batches of passages, from any source, that contain a seed outside ``passages``."""
        count = SeedThreshold(self.min_words, self.min_similarity)
        context_pages = math.ceil(count.reach / PAGE_WORDS)
        align_fn = partial(_align_pairs, count, context_pages)
        text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        disk_budget = self.step_bytes or max(text_bytes // 2, _MIN_STEP_BYTES)
        spans = collect_set(array("start", "end")).alias("known")
        known_spans = materialize(passages.groupBy(*DOC).agg(spans))
        with scratch_tables() as persist:
            with scratch_tables() as persist_temp:
                pages = persist_temp(
                    find_dense_pages(count, texts, text_bytes, known_spans.rows)
                )
                repeats, origins = map(persist, _split_repeats_and_origins(pages))
            hot_seeds = _find_hot_seeds(repeats, origins)
            n_matches = (
                _join_repeats_to_origins(
                    repeats.sample(_PROBED, seed=0), origins, hot_seeds
                ).count()
                / _PROBED
            )
            release_shuffles(texts.sparkSession)
            for repeats_batch in _split_by_hash(
                repeats, DOC, n_matches * _MATCH_BYTES / disk_budget
            ):
                with scratch_tables() as persist_temp:
                    pairs = persist_temp(
                        _build_candidate_pairs(
                            count,
                            _join_repeats_to_origins(repeats_batch, origins, hot_seeds),
                            known_spans,
                        )
                    )
                    pairs = assign_tiles(pairs, context_pages, by_source=True)
                    requests = persist_temp(build_page_requests(pairs, context_pages))
                    n_pages = requests.agg(F.sum(size("pages"))).first()[0] or 0
                    n_batches = n_pages * _PAGE_BYTES / disk_budget
                    batches = (
                        _split_by_hash(df, ["tile"], n_batches)
                        for df in (pairs, requests)
                    )
                    for batch in zip(*batches):
                        yield _materialise_passages(
                            _drop_nested_passages(_align_tiles(texts, *batch, align_fn))
                        )

    def _chain(self, matches: DataFrame, seed_words: int) -> DataFrame:
        """Return one row per ``chain`` between a document and a source, with the pages it spans."""
        pairs = matches.groupBy(*DOC, *SOURCE)
        pairs = pairs.agg(
            collect_set(_pack_ints("start", "source_start")).alias("matches")
        )
        chain_fn = partial(_chain_matches, seed_words, self.spacing)
        chained = annotate(
            pairs, ["matches"], chain_fn, _CHAINS_SCHEMA, _MATCHES_PER_BATCH
        )
        chains = chained.select(*DOC, *SOURCE, explode("chains").alias("chain"))

        def page_range(start_field: str) -> Column:
            first = col("chain")[0]
            last = element_at("chain", -1)
            return sequence(
                _page_number(first[start_field]),
                _page_number(last[start_field] + last["length"]),
            )

        return chains.withColumns(
            {"pages": page_range("start"), "source_pages": page_range("source_start")}
        )

    def _align(self, texts: DataFrame, chains: DataFrame) -> DataFrame:
        chains = assign_tiles(chains, _CONTEXT_PAGES)
        align_fn = partial(_align_chains, self.min_words, self.min_similarity)
        return _align_tiles(
            texts, chains, build_page_requests(chains, _CONTEXT_PAGES), align_fn
        )


def _align_tiles(
    texts: DataFrame, pairs: DataFrame, requests: DataFrame, align_fn: Callable
) -> DataFrame:
    fields = (
        pairs.select(*DOC, "source_id").schema.fields
        + StructType.fromDDL(_ALIGNMENT_SCHEMA).fields
    )
    columns = "start", "end", "source_id", "source_start", "source_end", "similarity"
    return map_tiles(texts, pairs, requests, align_fn, StructType(fields)).select(
        *DOC, *columns
    )


def _materialise_passages(passages: DataFrame) -> DataFrame:
    stored = spill(passages)
    release_shuffles(passages.sparkSession)
    return stored


def _split_by_hash(
    rows: DataFrame, key_cols: list[str], n_batches: float
) -> list[DataFrame]:
    n_buckets = max(math.ceil(n_batches), 1)
    return [
        rows.where(pmod(xxhash64(*key_cols), n_buckets) == bucket)
        for bucket in range(n_buckets)
    ]


def _split_repeats_and_origins(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``find_dense_pages`` into uncovered seeds and their candidate sources.

    The source side keeps only the seeds and marks that also occur on the uncovered side.
    """
    page_key = [*DOC, "page"]
    uncovered = pages.where("is_open")
    sources = pages.where("NOT is_open")
    mark = explode("marks").alias("mark")
    marks = lookup(
        sources.select(*page_key, mark),
        uncovered.select(mark).distinct(),
        ["mark"],
        "semi",
    )
    marks = marks.groupBy(*page_key).agg(collect_list("mark").alias("marks"))
    # A 64-bit mask of the marks rules out most disjoint arrays without scanning them.
    bitmask = expr(
        "aggregate(marks, 0L, (bits, mark) -> bits | shiftleft(1L, mark & 63)) AS bits"
    )
    repeats = uncovered.select("*", bitmask).select(
        *DOC, inline("runs"), "marks", "bits"
    )
    uncovered_seeds = uncovered.select(explode("runs.seed").alias("seed")).distinct()
    origins = lookup(
        sources.select(*page_key, inline("runs")), uncovered_seeds, ["seed"], "semi"
    )
    origins = origins.join(marks.select("*", bitmask), page_key).select(repeats.columns)
    return repeats, origins.toDF(
        *SOURCE, "seed", "source_starts", "source_marks", "source_bits"
    )


def _find_hot_seeds(repeats: DataFrame, origins: DataFrame) -> Measured:
    """Estimate which seeds have far more page pairs than marks.

    The estimate affects only performance, not the resulting matches.
    """
    sides = repeats.select("seed", "marks", lit(True)).union(
        origins.select("seed", "source_marks", lit(False))
    )
    sampled = (
        sides.toDF("seed", "marks", "is_own").sample(_PROBED, seed=0).groupBy("seed")
    )
    n_pairs = count_if("is_own") / _PROBED * count_if(~col("is_own"))
    is_hot = n_pairs > _PAIRS_PER_MARK * F.sum(size("marks"))
    return materialize(sampled.agg(is_hot.alias("is_busy")).where("is_busy"))


def _join_repeats_to_origins(
    repeats: DataFrame, origins: DataFrame, hot_seeds: Measured
) -> DataFrame:
    """Join each seed to all of its earlier occurrences that share a mark with it.

    Hot seeds add the mark to the join key, so pages with no common mark are never paired. Each
    exploded row carries the smaller marks, so two pages match only on their smallest common mark.
    """

    def explode_hot_marks(pages: DataFrame, marks_col: str) -> DataFrame:
        pages = lookup(pages, hot_seeds, ["seed"], "left")
        pages = pages.withColumn("keys", when(col("is_busy"), sort_array(marks_col)))
        pages = pages.select("*", posexplode_outer("keys").alias("smaller", "mark"))
        marks = coalesce(F.slice("keys", 1, col("smaller")), marks_col)
        return pages.withColumn(marks_col, marks).drop("is_busy", "keys", "smaller")

    is_candidate = expr("doc_id > source_id AND (bits & source_bits) != 0")
    is_match = when(
        is_candidate, arrays_overlap("marks", "source_marks") == isnull("mark")
    )
    sides = explode_hot_marks(repeats, "marks"), explode_hot_marks(
        origins, "source_marks"
    )
    return salted_join(*sides, ["seed", "mark"]).where(is_match)


def _build_candidate_pairs(
    count: SeedThreshold, matches: DataFrame, known_spans: Measured
) -> DataFrame:
    """Group ``matches`` by document and source, and add the pages they fall on.

    Keeps only pairs that have enough seeds or lie near a known passage.
    """
    pairs = (
        matches.repartition(*DOC, *SOURCE)
        .groupBy(*DOC, *SOURCE)
        .agg(
            collect_list(struct("starts", "source_starts")).alias("matches"),
            F.sum(size("starts")).alias("n_seeds"),
            (F.min(array_min("starts")) - count.reach).alias("lowest"),
            (F.max(array_max("starts")) + count.reach).alias("highest"),
        )
    )
    is_near_known_span = expr(
        "exists(known, span -> span[0] <= highest AND span[1] >= lowest)"
    )
    is_candidate = (col("n_seeds") >= count.fewest) | is_near_known_span
    pairs = lookup(pairs, known_spans, DOC, "left").where(is_candidate)

    def matched_pages(starts_field: str) -> Column:
        def page_bounds(starts: Column) -> Column:
            return array(
                _page_number(starts[0]), _page_number(array_max(starts) + count.size)
            )

        return array_distinct(
            flatten(transform(f"matches.{starts_field}", page_bounds))
        )

    pairs = pairs.select(*DOC, *SOURCE, "matches", "known")
    return pairs.withColumns(
        {
            "pages": matched_pages("starts"),
            "source_pages": matched_pages("source_starts"),
        }
    )


def _chain_matches(seed_words: int, spacing: int, matches: pa.Array) -> tuple:
    def build_chains(packed: list[int]) -> list[list[Anchor]]:
        unpacked = (divmod(match, 1 << 32) for match in packed)
        return list(chain_anchors(build_anchors(unpacked, seed_words, spacing)))

    values, offsets = (part.tolist() for part in flattened(matches))
    return ([build_chains(values[start:end]) for start, end in pairwise(offsets)],)


class _AnchorWindows:
    """Context windows around groups of anchors, with ``anchors`` relative to each window."""

    def __init__(
        self,
        excerpts: Excerpts,
        texts: list,
        sizes: np.ndarray,
        anchors: np.ndarray,
        spare: int,
    ):
        self._words = excerpts.words
        self.bounds = lengths_to_offsets(sizes)
        texts = np.array(texts)
        starts = np.minimum.reduceat(anchors[:2], self.bounds[:-1], axis=1)
        ends = np.maximum.reduceat(anchors[:2] + anchors[2], self.bounds[:-1], axis=1)
        self._shifts, ends = excerpts.around(texts, starts, ends, spare)
        self.firsts, self.lengths = (
            excerpts.index(texts, self._shifts),
            ends - self._shifts,
        )
        self.anchors = np.vstack(
            [anchors[:2] - self._shifts.repeat(sizes, axis=1), anchors[2]]
        )

    def __getitem__(self, group: int) -> tuple[memoryview, memoryview, list[Anchor]]:
        spans = zip(self.firsts[:, group].tolist(), self.lengths[:, group].tolist())
        texts = (
            memoryview(self._words[start : start + length]) for start, length in spans
        )
        return *texts, list(map(Anchor, *self.anchors[:, self.own(group)].tolist()))

    def own(self, group: int) -> slice:
        return slice(self.bounds[group], self.bounds[group + 1])

    def placed(self, group: int, alignment: Alignment) -> tuple:
        """Return an alignment's offsets in the full texts, followed by its similarity."""
        return (
            *(self._shifts[:, group].repeat(2) + alignment[:4]).tolist(),
            alignment.similarity,
        )


def _align_window(min_words: int, min_similarity: float, *window) -> list[Alignment]:
    return [
        alignment
        for alignment in align(*window, min_similarity)
        if alignment.end - alignment.start >= min_words
        and alignment.similarity >= min_similarity
    ]


def _align_chains(
    min_words: int, min_similarity: float, rows: pa.Table, excerpts: Excerpts
) -> pa.Table:
    chains = rows["chain"].combine_chunks()
    anchors = np.array(
        [field.to_numpy() for field in chains.flatten().flatten()], np.int64
    )
    texts = [excerpts.numbers(rows, key) for key in (DOC, SOURCE)]
    windows = _AnchorWindows(
        excerpts, texts, chains.value_lengths().to_numpy(), anchors, _CONTEXT_PAGES
    )
    passages = (
        (row, *windows.placed(row, alignment))
        for row in range(len(rows))
        for alignment in _align_window(min_words, min_similarity, *windows[row])
    )
    return _passages_to_table(rows, passages)


def _align_pairs(
    count: SeedThreshold, spare: int, pairs: pa.Table, excerpts: Excerpts
) -> pa.Table:
    for name, key in (("text", DOC), ("source", SOURCE)):
        pairs = pairs.append_column(name, pa.array(excerpts.numbers(pairs, key)))
    tables = [_passages_to_table(pairs, [])]
    cache = {}
    for batch in filter_candidate_pairs(count, pairs.sort_by("text"), excerpts, spare):
        rows, sizes, anchors = bundle_anchors(count, batch)
        if len(rows):
            texts = [batch[name].to_numpy()[rows] for name in ("text", "source")]
            windows = _AnchorWindows(excerpts, texts, sizes, anchors, spare)
            aligned = _align_bundles(count, excerpts, texts, windows, cache)
            passages = (
                (rows[bundle], *windows.placed(bundle, alignment))
                for bundle, alignment in aligned
            )
            tables.append(_passages_to_table(batch, passages))
    return pa.concat_tables(tables)


def _align_bundles(
    count: SeedThreshold,
    excerpts: Excerpts,
    texts: list,
    windows: _AnchorWindows,
    cache: dict,
) -> Iterator[tuple[int, Alignment]]:
    """Yield each bundle's alignments, trying chains of anchors first and then single anchors."""
    limits = count.min_words, count.min_similarity, count.reach, count.most_edits

    def align_bundle(
        words: memoryview,
        source: memoryview,
        anchors: list[Anchor],
        alignable: set[Anchor],
    ) -> list[Alignment]:
        def is_uncovered(anchor: Anchor) -> bool:
            start, _, length = anchor
            for alignment in alignments:
                if alignment.start <= start <= alignment.end - length:
                    return False
            return True

        alignments = []
        for chain in chain_anchors(anchors):
            if not alignable.isdisjoint(chain) and any(map(is_uncovered, chain)):
                alignments += _align_window(*limits[:2], words, source, chain)
        for anchor in anchors:
            if anchor in alignable and is_uncovered(anchor):
                alignments += align_through(words, source, anchor, *limits, cache)
        return alignments

    is_candidate, is_alignable = _screen_anchors(limits, excerpts, texts, windows)
    for bundle in np.flatnonzero(
        np.logical_or.reduceat(is_alignable, windows.bounds[:-1])
    ):
        (*sides, anchors), anchor_slice = windows[bundle], windows.own(bundle)
        candidates, alignable = (
            compress(anchors, mask[anchor_slice])
            for mask in (is_candidate, is_alignable)
        )
        yield from (
            (bundle, alignment)
            for alignment in align_bundle(*sides, list(candidates), set(alignable))
        )


def _screen_anchors(
    limits: tuple, excerpts: Excerpts, texts: list, windows: _AnchorWindows
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of anchors near enough shared bigrams, and the subset passing ``may_align``."""
    groups = np.arange(len(texts[0]))
    word_groups, source_groups = map(groups.repeat, windows.lengths)
    words, source = (
        excerpts.words[indices]
        for indices in map(ranges, windows.firsts, windows.lengths)
    )
    anchors = windows.anchors.copy()
    anchors[:2] += (windows.lengths.cumsum(1) - windows.lengths).repeat(
        np.diff(windows.bounds), 1
    )
    threshold = SeedThreshold(*limits[:2], size=2)
    is_candidate = np.ones(anchors.shape[1], bool)
    if threshold.fewest >= 1:
        is_dense = in_dense_shared_bigrams(
            threshold, words, word_groups, source, source_groups
        )
        is_candidate = is_dense[anchors[0]] | (anchors[2] < threshold.size)
    # Replace words missing from the other text with a sentinel, so anchors can share screening.
    words[~excerpts.may_hold(texts[1][word_groups], words)] = 0
    source[~excerpts.may_hold(texts[0][source_groups], source)] = 1
    is_alignable = is_candidate.copy()
    is_alignable[is_candidate] = may_align(
        words, source, anchors[:, is_candidate], *limits
    )
    return is_candidate, is_alignable


def _passages_to_table(pairs: pa.Table, passages: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples of a row index into ``pairs``, offsets and similarity."""
    offset_fields = [(name, np.int32) for name in Alignment._fields[:4]]
    records = np.fromiter(
        passages, [("row", np.int64), *offset_fields, ("similarity", np.float64)]
    )
    keys = {
        name: pairs[name].take(records["row"].copy()) for name in (*DOC, "source_id")
    }
    return pa.table(
        keys | {name: records[name].copy() for name in records.dtype.names[1:]}
    )


def _key() -> list[Column]:
    return [col("doc_id"), F.hash("text").alias("version")]


def _pack_ints(high: str, low: str) -> Column:
    """Pack two integers into a bigint, which aggregates much faster than a struct.

    ``low`` must be non-negative.
    """
    return shiftleft(col(high).cast("bigint"), 32) + col(low)


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another. For identical spans, keep the earliest source."""
    order = (
        "start",
        desc("end"),
        "source_id",
        "source_start",
        "source_end",
        desc("similarity"),
    )
    preceding = (
        Window.partitionBy(*DOC)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_prev_end = zeroifnull(F.max("end").over(preceding))
    return passages.withColumn("reach", max_prev_end).where("end > reach").drop("reach")


def _find_shared_seeds(
    seeded: DataFrame, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return all occurrences of seeds in multiple documents, with the earliest as ``source_id``."""
    seed_arrays = persist(seeded.select(*DOC, "seeds", "starts"))
    seeds = seed_arrays.select(
        *DOC, inline(arrays_zip("seeds", "starts")).alias("seed", "start")
    )
    id_ranges = seeds.groupBy("seed").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")
    )
    return persist(
        salted_join(seeds, id_ranges.where("source_id < last").drop("last"), ["seed"])
    )


def _match_first_occurrences(shared_seeds: DataFrame) -> DataFrame:
    """Join each repeat of a seed to its first occurrence."""
    first = F.min(_pack_ints("version", "start")).alias("first")
    origins = shared_seeds.where("doc_id = source_id").groupBy("seed").agg(first)
    origins = origins.select(
        "seed",
        shiftright("first", 32).cast("int").alias("source_version"),
        pmod("first", 1 << 32).alias("source_start"),
    )
    return salted_join(shared_seeds.where("doc_id > source_id"), origins, ["seed"])


def _find_uncovered_seeds(shared_seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the seeds that any document repeats outside all of its passages."""
    repeats = shared_seeds.where("doc_id > source_id").withColumn(
        "page", _page_number(col("start"))
    )
    # Include the page in the join key, since a long text may have very many seeds and passages.
    pages = explode(sequence(_page_number(col("start")), _page_number(col("end"))))
    spans = passages.select(*DOC, pages, "start", "end").toDF(
        "id", "hash", "leaf", "first", "end"
    )
    is_covered = "doc_id = id AND version = hash AND page = leaf AND start >= first AND start < end"
    return repeats.join(spans, expr(is_covered), "anti").select("seed").distinct()


def _page_number(word_offset: Column) -> Column:
    return floor(word_offset / PAGE_WORDS)


def _remove_passages(texts: pa.Array, passages: pa.Array) -> tuple:
    words = TokenizedTexts(as_bytes(texts))
    spans = [[] for _ in range(len(texts))]
    rows = np.arange(len(texts)).repeat(passages.value_lengths().to_numpy())
    packed_bounds = (
        rows << 32 | passages.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    for start, end in zip(*(bounds.tolist() for bounds in merge_spans(*packed_bounds))):
        spans[start >> 32].append((start & 0xFFFFFFFF, end & 0xFFFFFFFF))
    n_repeated = [sum(end - start for start, end in row) for row in spans]
    return words.counts, n_repeated, words.without(spans, texts.is_null())
