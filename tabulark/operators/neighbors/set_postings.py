"""Set similarity search within one shard by merging posting lists, without materializing a pairwise matrix.

Short postings are merged as lists. Prefix and length filtering restrict the scan to the query's rarest tokens and to
candidates of a qualifying size (Xiao et al., 2008); signatures then prune most pairs (Sandes et al., "Bitmap filter",
2020). Long postings are merged as bitmaps: bit-sliced adders count the shared tokens of 64 candidates per machine word,
and only candidates that meet the query's running threshold are emitted as pairs (Kaser and Lemire, "Compressed bitmap
indexes", 2016).
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabulark.operators.neighbors.postings import (
    ENTRIES_PER_BATCH,
    Entries,
    Leaders,
    Work,
    batch_by_cost,
    encode_items,
    spans,
)
from tabulark.operators.neighbors.scoring import TIE_TOLERANCE, id_order

WORD_BITS = 64
# An index uses ten times the memory of its input sets, so a similarity join indexes this many tokens at a time.
INDEX_BATCH_SIZE = 1 << 19
# Candidate blocks grow by this factor, so each is searched with a threshold tight enough to prune most of it.
_BLOCK_GROWTH = 4
_MAX_BLOCK = 1 << 14
_MAX_BITMAP_WORDS = 1 << 22
# Processing one pair from a posting list costs about as much as processing this many bitmap bits.
_BITMAP_ADVANTAGE = 1_000

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_in_shard(
    queries: pa.Table, candidates: pa.Table, *, k: int, work: Work
) -> pa.Table:
    """Return each query's k nearest sets, excluding itself and limited to its `radius` if that column is present."""
    top_k = Leaders(queries, candidates, k)
    for part in top_k.parts():
        _nearest_in_part(part, k, work)
    return top_k.pairs()


def _nearest_in_part(top_k: Leaders, k: int, work: Work) -> None:
    queries = top_k.queries
    candidates = top_k.candidates
    left, right, _ = encode_items(queries, candidates)
    min_similarity = 1 - top_k.radius(slice(None))
    if (use_lists := min_similarity > 0).any():
        index = _PostingLists(
            left, right, np.ones(len(right.items), bool), top_k.candidate_order, work
        )
        probes = np.flatnonzero(use_lists[left.rows])
        starts, lengths = index.stretches(probes, min_similarity)
        use_lists &= np.bincount(
            left.rows[probes], lengths, len(queries)
        ) * _BITMAP_ADVANTAGE < len(candidates)
        for pairs in index.merge(
            probes, starts, lengths * use_lists[left.rows[probes]], min_similarity
        ):
            _update_top_k(top_k, left, right, pairs)

    start = 0
    stop = max(WORD_BITS, k + 1, min(top_k.first_column, _MAX_BLOCK))
    while start < len(candidates) and not use_lists.all():
        block = _Bitmaps(
            left, right, np.arange(start, min(stop, len(candidates))), work
        )
        min_similarity = np.maximum(1 - top_k.radius(slice(None), with_ties=False), 0)
        for pairs in block.merge(np.flatnonzero(~use_lists), min_similarity):
            _update_top_k(top_k, left, right, pairs)
        start = stop
        stop = min(stop * _BLOCK_GROWTH, stop + _MAX_BLOCK)


def similar_in_shard(
    larger: pa.Table, smaller: pa.Table, *, least: Fraction, n_shards: int, work: Work
) -> pa.Table:
    """Return the pairs with Jaccard similarity >= `least` whose rarest shared token maps to their `bucket`.

    Tokens are integer codes ordered by ascending frequency. A token's bucket is its code modulo `n_shards`.
    """
    parts = batch_by_cost(
        pc.list_value_length(smaller["items"]).to_numpy(), INDEX_BATCH_SIZE
    )
    return pa.concat_tables(
        _similar_in_part(larger, smaller[part], least, n_shards, work) for part in parts
    )


def _similar_in_part(
    larger: pa.Table, smaller: pa.Table, least: Fraction, n_shards: int, work: Work
) -> pa.Table:
    left, right, tokens = encode_items(larger, smaller, by_value=True)
    buckets, (left_order, right_order) = tokens.to_numpy() % n_shards, id_order(
        larger, smaller
    )

    def prefix_mask(
        side: Entries, table: pa.Table, overlap_ratio: Fraction
    ) -> np.ndarray:
        sizes = side.sizes[side.rows]
        in_prefix = (
            sizes - side.positions()
        ) * overlap_ratio.denominator >= sizes * overlap_ratio.numerator
        return in_prefix & (
            buckets[side.items] == table["bucket"].to_numpy()[side.rows]
        )

    index = _PostingLists(
        left,
        right,
        prefix_mask(right, smaller, 2 * least / (1 + least)),
        right_order,
        work,
    )
    probes = np.flatnonzero(prefix_mask(left, larger, least))
    threshold = np.full(len(larger), least * (1 - TIE_TOLERANCE))
    matches = [np.empty((4, 0), np.int64)]
    for rows, columns, overlap in index.merge(
        probes, *index.stretches(probes, threshold, left_order), threshold
    ):
        union_size = left.sizes[rows] + right.sizes[columns] - overlap
        is_similar = overlap * least.denominator >= union_size * least.numerator
        matches.append(np.stack([rows, columns, overlap, union_size])[:, is_similar])
    rows, columns, *counts = np.hstack(matches)
    pair_fields = [
        *larger.select(["id", "n_copies"]).take(rows),
        *smaller.select(["id", "n_copies"]).take(columns),
    ]
    return pa.table(
        [*pair_fields, *counts],
        ["a", "a_copies", "b", "b_copies", "n_shared", "n_either"],
    )


def _update_top_k(top_k: Leaders, left: Entries, right: Entries, pairs: Pairs) -> None:
    rows, columns, overlap = pairs
    top_k.offer(
        rows, columns, 1 - overlap / (left.sizes[rows] + right.sizes[columns] - overlap)
    )


class _PostingLists:
    """An inverted index of the candidate entries selected by `is_indexed`, with postings sorted by set size and id."""

    def __init__(
        self,
        left: Entries,
        right: Entries,
        is_indexed: np.ndarray,
        right_order: np.ndarray,
        work: Work,
    ):
        self.left = left
        self.right = right
        self.work = work
        self.positions = left.positions()
        self.by_size = np.lexsort((right_order, right.sizes))
        self.ranking = (right.sizes << 32 | right_order)[self.by_size]
        self.postings = np.sort(
            right.items[is_indexed] << 32
            | np.argsort(self.by_size)[right.rows[is_indexed]]
        )
        self.columns = self.by_size[self.postings & 0xFFFFFFFF]
        hashes = np.uint64(1) << np.random.default_rng(0).integers(
            WORD_BITS, size=(2, left.n_items), dtype=np.uint64
        )
        self.signatures = [
            [np.bitwise_xor.reduceat(bits[s.items], s.starts) for s in (left, right)]
            for bits in hashes
        ]

    def stretches(
        self,
        probes: np.ndarray,
        least: np.ndarray,
        left_order: np.ndarray | None = None,
    ) -> tuple:
        """Return the start and length of the posting range to scan for each query entry in `probes`.

        A range covers the sets that can have similarity >= `least` if that entry is their first shared token. With
        `left_order`, it only includes sets that sort before the query by size and id.
        """
        rows = self.left.rows[probes]
        sizes, least = self.left.sizes[rows], least[rows]
        max_size = np.clip(
            (sizes - self.positions[probes]) * (1 + least) / least - sizes, 0, 1 << 30
        ).astype(np.int64)
        low = np.ceil(least * sizes).astype(np.int64) << 32
        high = max_size + 1 << 32
        if left_order is not None:
            high = np.minimum(high, sizes << 32 | left_order[rows])
        ranks = np.searchsorted(self.ranking, [low, high])
        bounds = np.searchsorted(self.postings, self.left.items[probes] << 32 | ranks)
        return bounds[0], np.maximum(bounds[1] - bounds[0], 0)

    def merge(
        self,
        probes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        least: np.ndarray,
    ) -> Iterator[Pairs]:
        """Yield (rows, columns, overlap) for the pairs in these posting ranges that may have similarity >= `least`.

        A pair is emitted only at its first shared token.
        """
        self.work.touched.add(int(lengths.sum()))
        max_diff_ratio = (1 - np.maximum(least, 0)) / (1 + np.maximum(least, 0))
        for batch in batch_by_cost(lengths):
            range_ids, posting_idx = spans(starts[batch], lengths[batch])
            hits = probes[batch][range_ids]
            columns = self.columns[posting_idx]
            for left_signatures, right_signatures in self.signatures:
                rows = self.left.rows[hits]
                max_hamming = max_diff_ratio[rows] * (
                    self.left.sizes[rows] + self.right.sizes[columns]
                )
                is_close = (
                    np.bitwise_count(left_signatures[rows] ^ right_signatures[columns])
                    <= max_hamming
                )
                hits, columns = hits[is_close], columns[is_close]
            is_first_hit = (
                self._overlaps(
                    hits - self.positions[hits], self.positions[hits], columns
                )
                == 0
            )
            hits, columns, rows = (
                hits[is_first_hit],
                columns[is_first_hit],
                self.left.rows[hits[is_first_hit]],
            )
            self.work.scored.add(len(rows))
            yield rows, columns, self._overlaps(
                hits, self.left.sizes[rows] - self.positions[hits], columns
            )

    def _overlaps(
        self, starts: np.ndarray, lengths: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        counts = np.zeros(len(columns), np.int64)
        for batch in batch_by_cost(lengths):
            range_ids, entries = spans(starts[batch], lengths[batch])
            matches, _ = self.right.find(
                columns[batch][range_ids], self.left.items[entries]
            )
            np.add.at(counts[batch], range_ids[matches], 1)
        return counts


class _Bitmaps:
    """A bitmap index over a block of candidates, sorted by size so the 64 sets in a word can share one threshold."""

    def __init__(self, left: Entries, right: Entries, columns: np.ndarray, work: Work):
        self.left, self.work = left, work
        self.columns = columns[np.argsort(right.sizes[columns])]
        self.smallest = right.sizes[self.columns[::WORD_BITS]]
        self.places, entries = spans(
            right.starts[self.columns], right.sizes[self.columns]
        )
        self.items = right.items[entries]
        in_block = (np.bincount(self.items, minlength=right.n_items) > 0)[left.items]
        self.tokens = left.items[in_block]
        self.counts = np.bincount(left.rows[in_block], minlength=len(left.sizes))
        self.starts = np.cumsum(self.counts) - self.counts

    def merge(self, rows: np.ndarray, least: np.ndarray) -> Iterator[Pairs]:
        """Yield (rows, columns, overlap) for the pairs that may have similarity >= `least`.

        Queries with too few tokens in this block are skipped.
        """
        rows = rows[self.counts[rows] >= least[rows] * self.left.sizes[rows]]
        query_tokens = np.flatnonzero(
            np.bincount(self.tokens[spans(self.starts[rows], self.counts[rows])[1]])
        )
        if len(query_tokens) * len(self.smallest) > _MAX_BITMAP_WORDS and len(rows) > 1:
            for half in np.array_split(rows, 2):
                yield from self.merge(half, least)
            return
        self.work.touched.add(len(rows) * len(self.columns))
        slots, bitmaps = self._bitmaps(query_tokens)
        # Batch queries of similar length together, padding with the empty bitmap in slot 0.
        rows = rows[np.argsort(-self.counts[rows])]
        while len(rows):
            width = max(self.counts[rows[0]], 1)
            batch, rows = np.split(
                rows,
                [math.ceil(ENTRIES_PER_BATCH / (width * max(len(self.smallest), 16)))],
            )
            batch, padded = np.sort(batch), np.zeros((width, len(batch)), np.int64)
            range_ids, entries = spans(self.starts[batch], self.counts[batch])
            padded[entries - self.starts[batch][range_ids], range_ids] = slots[
                self.tokens[entries]
            ]
            yield self._reaching(
                batch,
                _bit_planes_of_sum(list(bitmaps.take(padded, axis=0))),
                least[batch, None],
            )

    def _bitmaps(self, query_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = np.zeros(self.left.n_items, np.int64)
        slots[query_tokens] = np.arange(1, len(query_tokens) + 1)
        bitmaps = np.zeros((len(query_tokens) + 1, len(self.smallest)), np.uint64)
        words = slots[self.items] * len(self.smallest) + self.places // WORD_BITS
        np.add.at(
            bitmaps.reshape(-1),
            words,
            np.uint64(1) << (self.places & WORD_BITS - 1).astype(np.uint64),
        )
        bitmaps[0] = 0
        return slots, bitmaps.view(np.int64)

    def _reaching(
        self, rows: np.ndarray, planes: list[np.ndarray], least: np.ndarray
    ) -> Pairs:
        min_overlap = np.ceil(
            least / (1 + least) * (self.left.sizes[rows, None] + self.smallest)
        ).astype(np.int64)
        meets_threshold = -1
        for shift, plane in enumerate(planes):
            threshold_bit_unset = (min_overlap >> shift & 1) - 1
            meets_threshold = plane & meets_threshold | threshold_bit_unset & (
                plane | meets_threshold
            )
        words = np.flatnonzero(meets_threshold)
        words = words[min_overlap.take(words) >> len(planes) == 0]
        bits = np.unpackbits(
            meets_threshold.take(words).view(np.uint8), bitorder="little"
        ).view(bool)
        hits, bits = np.divmod(np.flatnonzero(bits), WORD_BITS)
        query_idx, candidate_idx = np.divmod(
            words[hits] * WORD_BITS + bits, len(self.smallest) * WORD_BITS
        )
        overlap = sum(
            (plane.take(words)[hits] >> bits & 1) << shift
            for shift, plane in enumerate(planes)
        )
        in_bounds = candidate_idx < len(self.columns)
        self.work.scored.add(int(in_bounds.sum()))
        return (
            rows[query_idx[in_bounds]],
            self.columns[candidate_idx[in_bounds]],
            overlap[in_bounds],
        )


def _bit_planes_of_sum(bitmaps: list[np.ndarray]) -> list[np.ndarray]:
    """Count how many bitmaps have each bit set, and return the counts as bit planes, least significant first."""
    planes = []
    while bitmaps:
        total, carries = bitmaps.pop(), []
        while bitmaps:
            a = bitmaps.pop()
            b = bitmaps.pop() if bitmaps else 0
            partial_sum = a ^ b
            carries.append(a & b | partial_sum & total)
            total ^= partial_sum
        planes.append(total)
        bitmaps = carries
    return planes
