"""Find repeated word windows in a corpus by prefix doubling.

See Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns in Strings, Trees and
Arrays" (1972). A window can only repeat if both its halves do, so the texts are read just once, to
assign a name (a content fingerprint) to every window of the initial length. Each later level joins
two repeated windows into one of twice the length, derives its name from theirs, and keeps only
names that occur at least twice.

Each batch is first deduplicated locally and forwards one window per name. The other windows are
known to repeat and are partitioned directly by document. This limits skew: even a passage that
makes up a third of the corpus sends only one window per batch to its name's group. As in the paper,
that group ranks the repeated names, so most windows are shuffled back to their documents with a
small integer instead of a hash.

Once only repeat lengths are needed, most windows are redundant. Every repeat has a left boundary
(flagged ``opening``) before which its occurrences differ, and the non-overlapping windows aligned
to it are enough to double the repeat. This gives the same lengths from a fraction of the windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from trackspark.functions.arrow import list_offsets
from trackspark.llm.window_packs import (
    FAN_OUT,
    PACK_SCHEMA,
    WINDOW_DTYPE,
    WindowPartitioner,
    unpack_windows,
)
from trackspark.llm.words import (
    hash_pairs,
    hash_ngrams,
    hash_strings,
    limit_arrow_batch_size,
    split_words,
    text_slices,
)
from trackspark.operators.unions import union_all
from trackspark.sources.scratch import Scratch, eager_shuffle_cleanup

WINDOWS_PER_GROUP = 700_000
MIN_GROUPS = 12
BYTES_PER_WORD = 6
SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"
DOCUMENT_SPANS_SCHEMA = f"doc_id BIGINT, variant BIGINT, length INT, spans {SPANS_TYPE}"


@dataclass(frozen=True)
class WindowLevel:
    """The repeated windows of one length, packed by document."""

    length: int
    packs: DataFrame
    with_spans: bool
    # The result of holders(), if it was already computed while building the next level.
    listed: DataFrame | None = None

    def holders(self) -> DataFrame:
        """Return ``doc_id``, ``variant`` and ``length`` for each text with a repeated window.

        If ``with_spans`` is set, ``spans`` holds the word ranges covered by windows that also occur
        in a document with a lower id.
        """
        if self.listed is not None:
            return self.listed
        length, with_spans = self.length, self.with_spans
        return self.packs.groupBy("address").applyInArrow(
            lambda packs: _build_document_matches(
                *_unpack_sorted_windows(packs, with_spans), length, with_spans
            ),
            DOCUMENT_SPANS_SCHEMA,
        )


def find_repeated_windows(
    texts: DataFrame,
    text_bytes: int,
    lengths: Iterable[int],
    complete_length: int | None = None,
    windows_per_group: int = WINDOWS_PER_GROUP,
    fan_out: int = FAN_OUT,
) -> Iterator[WindowLevel]:
    """Yield a level for each of ``lengths``, stopping when no repeated windows remain.

    ``texts`` has one ``text`` per ``doc_id`` and ``variant``, totalling ``text_bytes``. Each length
    must be at most twice the previous one. A level is valid only until the next one is requested.
    Tasks hold about ``windows_per_group`` windows at a time, or all the windows of one document.

    Document matches at ``complete_length`` include spans. Later levels keep only windows aligned to
    a repeat's left boundary, but still cover every text that has a repeat of that length.
    """
    spark = texts.sparkSession
    scratch = Scratch(texts.sparkSession)
    level = None
    num_candidates = text_bytes // BYTES_PER_WORD
    for length in lengths:
        # Boundary flags propagate within a group, so the level computing them keeps the partitioning.
        if not (level and length == complete_length):
            partitioner = WindowPartitioner(
                max(num_candidates // windows_per_group, MIN_GROUPS), fan_out
            )
        previous_scratch = scratch
        scratch = Scratch(spark)
        sweep_results = []
        for sweep in partitioner.sweeps():
            if level:
                candidates = _extend_windows(level, length, complete_length, sweep)
            else:
                candidates = _build_initial_windows(texts, length, sweep)
            with eager_shuffle_cleanup(spark), limit_arrow_batch_size(spark):
                sweep_results.append(
                    scratch.keep(_filter_repeated_windows(candidates, sweep))
                )
        rows = union_all(sweep_results)
        if level:
            yield replace(level, listed=rows.select(inline("holders")))
        previous_scratch.discard()
        packs = rows.filter("by_document IS NOT NULL").drop("holders")
        level = WindowLevel(length, packs, with_spans=length == complete_length)
        num_candidates = packs.agg(F.sum("windows")).first()[0]
        if not num_candidates:
            break
    if level and num_candidates:
        yield level
    scratch.discard()


def _build_initial_windows(
    texts: DataFrame, length: int, partitioner: WindowPartitioner
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_slices(batch["text"]):
                yield from _partition_windows(
                    _hash_windows(batch[batch_slice], length), partitioner
                ).to_batches()

    # Sort so that a retried task builds the same slices and emits the same windows.
    return texts.sortWithinPartitions("doc_id", "variant").mapInArrow(
        hash_batches, PACK_SCHEMA
    )


def _extend_windows(
    level: WindowLevel,
    length: int,
    complete_length: int | None,
    partitioner: WindowPartitioner,
) -> DataFrame:
    """Build the next level's candidate packs and, in the first sweep, this level's document matches.

    Both need the windows grouped by document, so they share one shuffle. Each group's matches are
    emitted in the ``holders`` column of a single row with no pack and a null ``by_document``.
    """
    previous_length = level.length
    with_spans = level.with_spans
    with_matches = partitioner.share == 0
    aligned_only = bool(complete_length and length > complete_length)

    def extend(packs):
        windows, positions = _unpack_sorted_windows(packs, compared=aligned_only)
        is_selected = np.ones(len(windows), bool)
        if length == complete_length:
            _set_preceding_words(windows, positions)
        elif aligned_only:
            is_selected = _aligned_window_mask(windows, positions, length)
        candidate_packs = _partition_windows(
            _join_halves(
                windows,
                positions,
                np.flatnonzero(is_selected),
                length - previous_length,
            ),
            partitioner,
        )
        if not with_matches:
            return candidate_packs
        matches = (
            _build_document_matches(windows, positions, previous_length, with_spans)
            .to_struct_array()
            .combine_chunks()
        )
        match_list = pa.ListArray.from_arrays([0, len(matches)], matches)
        matches_row = pa.table({"address": packs["address"][:1], "holders": match_list})
        return pa.concat_tables(
            [candidate_packs, matches_row], promote_options="default"
        )

    schema = (
        f"{PACK_SCHEMA}, holders ARRAY<STRUCT<{DOCUMENT_SPANS_SCHEMA}>>"
        if with_matches
        else PACK_SCHEMA
    )
    return level.packs.groupBy("address").applyInArrow(extend, schema)


def _filter_repeated_windows(
    candidates: DataFrame, partitioner: WindowPartitioner
) -> DataFrame:
    def filter_group(packs):
        if packs["by_document"][0].as_py():
            return packs
        group = packs["address"][0].as_py() * partitioner.shares + partitioner.share
        return partitioner.pack(
            _select_repeated_in_group(unpack_windows(packs), group), by_document=True
        )

    return _route_packs(
        _repack_by_address(_route_packs(candidates, partitioner), filter_group),
        partitioner,
    )


def _route_packs(packs: DataFrame, partitioner: WindowPartitioner) -> DataFrame:
    """Route newly partitioned packs through any remaining shuffle hops."""

    def make_repacker(hop: int):
        return lambda group: partitioner.pack(
            unpack_windows(group), group["by_document"][0].as_py(), hop
        )

    for hop in range(1, len(partitioner.spans)):
        packs = _repack_by_address(packs, make_repacker(hop))
    return packs


def _repack_by_address(
    rows: DataFrame, repack: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Group packs by address and apply ``repack``. Document match rows pass through unchanged."""

    def repack_group(group):
        if not group["by_document"][0].is_valid:
            return group
        empty_table = group.schema.empty_table()
        return pa.concat_tables([empty_table, repack(group)], promote_options="default")

    return rows.groupBy("by_document", "address").applyInArrow(
        repack_group, rows.schema
    )


def _unpack_sorted_windows(
    packs: pa.Table, compared: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack complete documents and return their windows in text order, with their positions."""
    windows, positions = _sort_by_position(unpack_windows(packs))
    if compared:
        # Among a document's identical windows, only the first has been compared corpus-wide.
        _flag_duplicates(windows)
    return windows, positions


def _hash_windows(texts: pa.RecordBatch, length: int) -> np.ndarray:
    words = split_words(texts["text"])
    text_indices, starts = words.windows(length)
    windows = np.zeros(len(starts), WINDOW_DTYPE)
    windows["name"] = hash_ngrams(hash_strings(words.vocabulary)[words.ids], length)[
        starts
    ]
    windows["doc_id"] = texts["doc_id"].to_numpy()[text_indices]
    windows["variant"] = texts["variant"].to_numpy()[text_indices]
    windows["start"] = starts - words.offsets[text_indices]
    windows["opening"] = True
    return windows


def _set_preceding_words(windows: np.ndarray, positions: np.ndarray) -> None:
    """Set each window's left-context hash and left-boundary flag in place.

    If the window one word earlier was filtered out, no other occurrence is preceded by that word.
    """
    windows["opening"] = np.diff(positions, prepend=positions[:1]) != 1
    windows["before"] = hash_pairs(
        np.roll(windows["name"], 1), np.uint64(0)
    ) >> np.uint64(32)


def _aligned_window_mask(
    windows: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of windows a multiple of ``length`` words from a left boundary in their text."""
    phases = positions - windows["start"] + windows["start"] % length
    return np.isin(phases, phases[windows["opening"]])


def _join_halves(
    windows: np.ndarray, positions: np.ndarray, left_indices: np.ndarray, shift: int
) -> np.ndarray:
    """Join each window at ``left_indices`` to the one ``shift`` words later, if it is present."""
    right_indices = np.searchsorted(positions, positions[left_indices] + shift)
    has_right = (
        positions.take(right_indices, mode="clip") == positions[left_indices] + shift
    )
    joined = windows.take(left_indices[has_right])
    right = windows.take(right_indices[has_right])
    checksums = joined["check"].astype(np.uint64) << np.uint64(32) | right["check"]
    joined["check"] = hash_pairs(
        right["name"] ^ checksums, joined["name"]
    ) >> np.uint64(32)
    joined["name"] = hash_pairs(joined["name"], right["name"])
    joined["repeated"] = joined["later"] = False
    return joined


def _partition_windows(windows: np.ndarray, partitioner: WindowPartitioner) -> pa.Table:
    """Partition first occurrences by name and duplicates by document. Input must be in text order."""
    windows = partitioner.share_of(windows)
    is_first = _flag_duplicates(windows)
    representatives = windows.compress(is_first)
    duplicates = windows.compress(~is_first)
    duplicates["before"] = 0
    return pa.concat_tables(
        [partitioner.pack(representatives, False), partitioner.pack(duplicates, True)]
    )


def _select_repeated_in_group(windows: np.ndarray, group: int) -> np.ndarray:
    """Return a name group's repeated windows, re-encoding each name as the group id and its rank.

    A name keeps its hash if local duplicates were already partitioned by document under that hash,
    or if only its checksum distinguishes it from another name. Ranks do not depend on input order.
    """
    has_local_duplicates = windows["repeated"].copy()
    _flag_duplicates(windows)
    windows, has_local_duplicates = (
        windows.compress(windows["repeated"]),
        has_local_duplicates[windows["repeated"]],
    )
    windows["before"] = 0
    names, ranks = np.unique(windows["name"], return_inverse=True)
    checksums = np.zeros(len(names), np.uint32)
    checksums[ranks] = windows["check"]
    keep_hash = np.isin(
        ranks, ranks[has_local_duplicates | (checksums[ranks] != windows["check"])]
    )
    windows["name"][~keep_hash] = group << 32 | ranks[~keep_hash]
    windows["check"][~keep_hash] = 0
    # Ranks compress better when they are not interleaved with hashes.
    return windows.take(np.argsort(keep_hash, kind="stable"))


def _flag_duplicates(windows: np.ndarray) -> np.ndarray:
    """Update flags in place for duplicates within ``windows``; return a first-occurrence mask."""
    is_first = np.zeros(len(windows), bool)
    if not len(windows):
        return is_first
    names, checksums, doc_ids = (
        windows[field].copy() for field in ("name", "check", "doc_id")
    )
    order = np.argsort(names)
    key_changes = np.diff(names[order]) != 0
    if (np.diff(checksums[order]) != 0)[~key_changes].any():
        order = np.lexsort((checksums, names))
        key_changes |= np.diff(checksums[order]) != 0
    # Most names are unique, so only duplicates are processed further.
    is_run_start = np.append(True, key_changes)
    is_run_end = np.append(key_changes, True)
    is_unique = is_run_start & is_run_end
    is_first[order[is_unique]] = True
    duplicate_indices = order[~is_unique]
    run_starts = np.flatnonzero(is_run_start[~is_unique])

    def reduce_by_name(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(
            reducer.reduceat(values, run_starts),
            np.diff(run_starts, append=len(duplicate_indices)),
        )

    # A window already flagged as "later" implies an occurrence with a lower doc_id.
    min_doc_ids = reduce_by_name(
        np.minimum, doc_ids[duplicate_indices] - windows["later"][duplicate_indices]
    )
    left_context = windows["before"][duplicate_indices]
    is_boundary = windows["opening"][duplicate_indices] | (
        left_context != reduce_by_name(np.minimum, left_context)
    )
    windows["repeated"][duplicate_indices] = True
    windows["later"][duplicate_indices] = doc_ids[duplicate_indices] > min_doc_ids
    windows["opening"][duplicate_indices] = reduce_by_name(np.logical_or, is_boundary)
    is_first[np.minimum.reduceat(duplicate_indices, run_starts)] = True
    return is_first


def _sort_by_position(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted windows and their positions, encoded as ``text_index << 32 | word_offset``."""
    positions = _text_indices(windows) << 32 | windows["start"]
    order = np.argsort(positions)
    return windows.take(order), positions[order]


def _text_indices(windows: np.ndarray) -> np.ndarray:
    doc_ids = windows["doc_id"].copy()
    text_keys = np.searchsorted(np.unique(doc_ids), doc_ids) << 32 | windows["variant"]
    return np.searchsorted(np.unique(text_keys), text_keys)


def _build_document_matches(
    windows: np.ndarray, positions: np.ndarray, length: int, with_spans: bool
) -> pa.Table:
    later_positions = positions[windows["later"] & with_spans]
    starts = later_positions[
        np.diff(later_positions, prepend=later_positions[:1] - length - 1) > length
    ]
    ends = (
        later_positions[
            np.diff(later_positions, append=later_positions[-1:] + length + 1) > length
        ]
        + length
    )
    word_offsets = [starts.astype(np.int32), ends.astype(np.int32)]
    spans = pa.StructArray.from_arrays(word_offsets, ["start", "end"])
    first_windows = windows[np.diff(positions >> 32, prepend=-1) > 0]
    return pa.table(
        {
            **{
                field: first_windows[field].astype(np.int64)
                for field in ("doc_id", "variant")
            },
            "length": np.full(len(first_windows), length, np.int32),
            "spans": pa.ListArray.from_arrays(
                list_offsets(starts >> 32, len(first_windows)), spans
            ),
        }
    )
