"""Cross-document substring deduplication with a count-min sketch prefilter.

The first pass counts all word windows in a count-min sketch (Cormode and Muthukrishnan, 2005).
The sketch is hash-partitioned, so it scales with the corpus and never has to fit on one machine:
each slice of documents sends a sparse sketch to each partition, where they are merged. A sketch
never underestimates, so a window with an estimated count of one is unique. The second pass groups
only the remaining windows by a 128-bit digest of their words and finds each group's minimum doc id.

Both passes resolve duplicates within a slice before the shuffle. This limits skew: a passage shared
by a third of all documents is sent to its partition once per slice instead of once per document.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, isnotnull, lit, octet_length
from xxhash import xxh3_128_digest

from evenkeel.llm.records import VARINT, RecordLayout
from evenkeel.llm.tasks import Parts, to_struct_lists, map_text_slices, settle
from evenkeel.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    hash_to_bucket,
    expand_runs,
    hash_windows,
    mix64,
    run_start_mask,
)
from evenkeel.workspace import release_materialized

WINDOW_WORDS = 13
# Target bytes of text per sketch partition, and target windows per task in the second pass.
SKETCH_PART_BYTES = 12 << 20
WINDOWS_PER_PARTITION = 500_000
SKETCH_DEPTH = 4
CELLS_PER_WINDOW = 4
_SLICE_BYTES = 2 << 20

# ``count`` is the window's count within its slice. Zero marks a duplicate already found there.
_COUNT_LAYOUT = RecordLayout(key="uint32", count="uint8", doc_id="int64", place=VARINT)
_DIGEST_LAYOUT = RecordLayout(
    high="uint64", low="uint64", doc_id="int64", variant="int32", place=VARINT
)
_RUN_LAYOUT = RecordLayout(doc_id="int64", variant="int32", start=VARINT, length=VARINT)
_RUN_LISTS_SCHEMA = (
    "doc_id bigint, variant int, runs array<struct<start: bigint, end: bigint>>"
)


class CountMinSketch:
    """A count-min sketch whose counters saturate at two, which is enough to detect duplicates."""

    def __init__(self, width: int, depth: int = SKETCH_DEPTH):
        self.counters = np.zeros((depth, max(width, 1)), np.uint8)

    def _cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        hashes = mix64(keys.astype(np.uint64) * GOLDEN_RATIO_64 + np.uint64(row))
        return hash_to_bucket(hashes, self.counters.shape[1])

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge in sparse sketches, given as keys and their positive counts."""
        for row, counters in enumerate(self.counters):
            cells = self._cells(keys, row)
            counters[cells] = np.minimum(counters[cells] + counts, 2)
            # Colliding keys overwrite each other above, but their combined count is at least two.
            counters[_duplicate_values(cells)] = 2

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count, capped at two. Never underestimates below the cap."""
        row_estimates = (
            counters[self._cells(keys, row)]
            for row, counters in enumerate(self.counters)
        )
        return np.minimum.reduce(list(row_estimates))


def _duplicate_values(values: np.ndarray) -> np.ndarray:
    """Return the values that occur more than once, in sorted order."""
    sorted_values = np.sort(values)
    return sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]


def _partition_ids(doc_ids: np.ndarray, num_partitions: int) -> np.ndarray:
    return hash_to_bucket(
        mix64(doc_ids.view(np.uint64) + GOLDEN_RATIO_64), num_partitions
    )


def _merge_runs(
    doc_id: np.ndarray, variant: np.ndarray, start: np.ndarray, length: np.ndarray
) -> dict[str, np.ndarray]:
    """Sort runs of window positions and merge adjacent or overlapping runs within each text."""
    order = np.lexsort((start, variant, doc_id))
    doc_id = doc_id[order]
    variant = variant[order]
    start = start[order]
    text_offset = np.cumsum(run_start_mask(doc_id, variant)) << 32
    max_end = np.maximum.accumulate(text_offset + start + length[order])
    run_starts = np.flatnonzero(
        text_offset + start > np.r_[-1, max_end[:-1]][: len(max_end)]
    )
    end = np.maximum.reduceat(max_end, run_starts) - text_offset[run_starts]
    start = start[run_starts]
    return dict(
        doc_id=doc_id[run_starts],
        variant=variant[run_starts],
        start=start,
        length=end - start,
    )


def _collect_runs_by_text(
    packed: DataFrame,
    select_windows: Callable[[pa.Table], tuple[np.ndarray, ...]],
    partitions: Parts,
) -> DataFrame:
    """Apply ``select_windows`` to each partition and collect one list of runs per text."""

    def select_runs(rows: pa.Table) -> pa.Table:
        doc_id, variant, position = select_windows(rows)
        runs = _merge_runs(doc_id, variant, position, np.ones(len(position), np.int64))
        return pa.table(
            _RUN_LAYOUT.pack(_partition_ids(runs["doc_id"], partitions.count), **runs)
        )

    def collect_runs(rows: pa.Table) -> pa.Table:
        runs = _merge_runs(
            *(_RUN_LAYOUT.unpack(rows, name) for name in _RUN_LAYOUT.fields)
        )
        text_starts = np.flatnonzero(run_start_mask(runs["doc_id"], runs["variant"]))
        offsets = np.append(text_starts, len(runs["start"]))
        run_lists = to_struct_lists(
            offsets, start=runs["start"], end=runs["start"] + runs["length"]
        )
        key_columns = {name: runs[name][text_starts] for name in ("doc_id", "variant")}
        return pa.table({**key_columns, "runs": run_lists})

    selected = partitions.group(packed).applyInArrow(select_runs, _RUN_LAYOUT.schema)
    return settle(
        partitions.group(selected).applyInArrow(collect_runs, _RUN_LISTS_SCHEMA)
    )


def _estimated_repeats(rows: pa.Table) -> tuple[np.ndarray, ...]:
    key = _COUNT_LAYOUT.unpack(rows, "key")
    count = _COUNT_LAYOUT.unpack(rows, "count")
    chunks = [slice(start, start + (1 << 17)) for start in range(0, len(key), 1 << 17)]
    sketch = CountMinSketch(CELLS_PER_WINDOW * len(key))
    for chunk in chunks:
        sketch.add(key[chunk][count[chunk] > 0], count[chunk][count[chunk] > 0])
    is_candidate = np.concatenate(
        [sketch.estimate(key[chunk]) > 1 for chunk in chunks]
    ) | (count == 0)
    doc_id, position = (
        _COUNT_LAYOUT.unpack(rows, name)[is_candidate] for name in ("doc_id", "place")
    )
    return doc_id, np.zeros(len(position), np.int32), position


def _distinct_text_indices(texts: list[bytes], rows: pa.RecordBatch) -> list[int]:
    """Return one row index for each distinct ``(doc_id, text)`` pair in a slice."""
    pairs = zip(rows["doc_id"].to_pylist(), texts)
    return list({pair: i for i, pair in enumerate(pairs)}.values())


def find_candidate_windows(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return, per ``doc_id``, the ``runs`` of window positions that may be duplicates."""
    docs_with_id = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("bigint"), "text"
    )
    text_bytes = docs_with_id.agg(F.sum(octet_length("text"))).first()[0] or 1
    partitions = Parts.for_load(docs.sparkSession, text_bytes, SKETCH_PART_BYTES)

    def build_sparse_sketch(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        distinct_idx = _distinct_text_indices(texts, rows)
        words = Words.spaced([texts[i] for i in distinct_idx])
        text_idx, position = expand_runs(np.maximum(words.counts - width + 1, 0))
        hashes = hash_windows(words.hashes(), width)[words.bounds[text_idx] + position]
        doc_id = rows["doc_id"].to_numpy()[distinct_idx][text_idx]
        count = np.ones(len(hashes), np.uint8)
        order = np.argsort(hashes)
        duplicate_idx = np.flatnonzero(~run_start_mask(hashes[order]))
        count[order[duplicate_idx - 1]] = 2
        count[order[duplicate_idx]] = 0
        partition_id = np.where(
            count > 0,
            hash_to_bucket(hashes, partitions.count),
            _partition_ids(doc_id, partitions.count),
        )
        key = hashes.astype(np.uint32) * (count > 0)
        return _COUNT_LAYOUT.pack(
            partition_id, key=key, count=count, doc_id=doc_id, place=position
        )

    sketches = map_text_slices(
        docs_with_id, build_sparse_sketch, _COUNT_LAYOUT.schema, _SLICE_BYTES
    )
    return _collect_runs_by_text(sketches, _estimated_repeats, partitions)


def _has_earlier_duplicate(
    high: np.ndarray, low: np.ndarray, doc_id: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose digest also occurs with a lower ``doc_id``."""
    order = np.argsort(high)
    if np.any(run_start_mask(high[order]) != run_start_mask(high[order], low[order])):
        order = np.lexsort((low, high))
    is_group_start = run_start_mask(high[order], low[order])
    min_doc_id = np.minimum.reduceat(doc_id[order], np.flatnonzero(is_group_start))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_id[order] > min_doc_id[np.cumsum(is_group_start) - 1]
    return is_duplicate


def _find_later_duplicates(rows: pa.Table) -> tuple[np.ndarray, ...]:
    high, low, doc_id, variant, position = (
        _DIGEST_LAYOUT.unpack(rows, name) for name in _DIGEST_LAYOUT.fields
    )
    is_duplicate = _has_earlier_duplicate(high, low, doc_id) | (
        (high == 0) & (low == 0)
    )
    return doc_id[is_duplicate], variant[is_duplicate], position[is_duplicate]


def _text_variant() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return F.hash("text")


def find_duplicate_windows(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return, per text, the ``runs`` of positions whose window also occurs with a lower id."""
    candidates = find_candidate_windows(docs, width)
    windows_per_doc = aggregate(
        "runs", lit(0).cast("bigint"), lambda acc, run: acc + run.end - run.start
    )
    num_candidates = candidates.agg(F.sum(windows_per_doc)).first()[0] or 1
    partitions = Parts.for_load(
        docs.sparkSession, num_candidates, WINDOWS_PER_PARTITION
    )

    def compute_digests(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        distinct_idx = _distinct_text_indices(texts, rows)
        rows = rows.take(distinct_idx)
        words = Words.spaced([b" ".join(texts[i].split()) for i in distinct_idx])
        start, end = (field.to_numpy() for field in rows["runs"].flatten().flatten())
        run_idx, offset = expand_runs(end - start)
        text_idx, position = (
            expand_runs(rows["runs"].value_lengths().to_numpy())[0][run_idx],
            start[run_idx] + offset,
        )
        in_bounds = position + width <= words.counts[text_idx]
        text_idx, position = text_idx[in_bounds], position[in_bounds]
        first_word = words.bounds[text_idx] + position
        spans = map(
            slice,
            words.starts[first_word].tolist(),
            words.ends[first_word + width - 1].tolist(),
        )
        digests = b"".join(map(xxh3_128_digest, map(words.data.__getitem__, spans)))
        high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        doc_id, variant = (
            rows[name].to_numpy()[text_idx] for name in ("doc_id", "variant")
        )
        # A zero digest marks a window already matched to a lower doc_id within this slice.
        unresolved = ~_has_earlier_duplicate(high, low, doc_id)
        partition_id = np.where(
            unresolved,
            hash_to_bucket(high, partitions.count),
            _partition_ids(doc_id, partitions.count),
        )
        high, low = high * unresolved, low * unresolved
        return _DIGEST_LAYOUT.pack(
            partition_id,
            high=high,
            low=low,
            doc_id=doc_id,
            variant=variant,
            place=position,
        )

    texts = docs.select(
        col("doc_id").cast("bigint"), _text_variant().alias("variant"), "text"
    )
    candidate_docs = texts.join(candidates.drop("variant"), "doc_id")
    duplicates = _collect_runs_by_text(
        map_text_slices(candidate_docs, compute_digests, _DIGEST_LAYOUT.schema),
        _find_later_duplicates,
        partitions,
    )
    release_materialized(candidates)
    return duplicates


def remove_duplicate_substrings(
    docs: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from each text the words of any window that also occurs in a document with a lower id.

    A window is ``width`` consecutive words, compared without normalization against the original
    input, so the first document containing a passage keeps it. Rows that share an id are not
    deduplicated against each other, and each produces an output row. Rows with a null id neither
    lose words nor cause removals from other rows. Empty input produces empty output.

    Returns:
        ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges (end-exclusive),
        and ``text``: the remaining words joined by single spaces.
    """

    def remove_runs(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        results = []
        for text, runs in zip(texts, rows["runs"].to_pylist()):
            words = text.split()
            kept_words = []
            removed_ranges = []
            cursor = 0
            for run in runs or ():
                if removed_ranges and run["start"] <= cursor:
                    removed_ranges[-1]["end"] = run["end"] + width - 1
                else:
                    kept_words += words[cursor : run["start"]]
                    removed_ranges.append(
                        {"start": run["start"], "end": run["end"] + width - 1}
                    )
                cursor = removed_ranges[-1]["end"]
            kept_words += words[cursor:]
            results.append(
                (
                    len(words),
                    len(words) - len(kept_words),
                    removed_ranges,
                    b" ".join(kept_words),
                )
            )
        dtypes = [pa.int64(), pa.int64(), rows["runs"].type, pa.string()]
        columns = [
            pa.array(column, dtype) for column, dtype in zip(zip(*results), dtypes)
        ]
        names = ["doc_id", "n_words", "n_removed", "removed", "text"]
        return pa.record_batch([rows["doc_id"], *columns], names)

    texts = docs.select(
        col("doc_id").cast("bigint"), _text_variant().alias("variant"), "text"
    )
    texts_with_runs = texts.join(
        find_duplicate_windows(docs, width), ["doc_id", "variant"], "left"
    )
    return map_text_slices(
        texts_with_runs,
        remove_runs,
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "removed array<struct<start: bigint, end: bigint>>, text string",
    )
