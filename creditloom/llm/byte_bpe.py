"""Byte-level BPE vectorized over padded NumPy matrices, producing the same token ids as tiktoken.

Each batch of texts is pre-tokenized into pieces, which are deduplicated and bucketed by length, one
matrix row per piece. Each iteration merges the leftmost lowest-rank pair in every row, shrinking
the matrix by one column. Fully merged rows are removed. Merge ranks are looked up in a hash table.

Each worker caches token ids by word and runs the merges only on cache misses.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    pad_rows,
    slice_by_size,
    expand_spans,
    to_binary,
)
from creditloom.llm.documents import map_arrow_columns, cache_per_worker, sanitize_text
from creditloom.llm.word_cache import WordCache

# Pre-tokenization pattern for GPT-2 family vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

_IDS_PER_BATCH = 2**18
_NO_MERGE = np.iinfo(np.int32).max
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class MergeRankTable:
    """An open-addressing hash table mapping adjacent token pairs to their merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, values = np.array(merges, np.int64).reshape(-1, 2).T
        self._bits = (4 * len(keys) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        stored_keys = self._keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(probing):
            slots[probing] = self._next(slots[probing])
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
        return self._ranks[slots].reshape(left.shape)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * _GOLDEN_RATIO >> 64 - self._bits).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self._keys)


class ByteBpe:
    """A byte-level BPE tokenizer. Its vocabulary must include all 256 single-byte tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self.ranks, self.pattern = dict(ranks), pattern
        self._splitter = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._padding = max(ranks.values()) + 1
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(self._padding)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        piece_to_index: dict[str, int] = defaultdict(count().__next__)
        piece_indices, text_offsets = [], [0]
        for text in texts:
            piece_indices += map(
                piece_to_index.__getitem__, self._splitter.findall(text)
            )
            text_offsets.append(len(piece_indices))
        unique_encodings = self._encode_pieces(
            [piece.encode() for piece in piece_to_index]
        )
        encodings = unique_encodings.take(np.array(piece_indices, np.int64))
        return pa.ListArray.from_arrays(
            encodings.offsets.take(text_offsets), encodings.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids, lengths = from_lists(ids)
        tokens = self._tokens.take(flat_ids)
        if tokens.null_count:
            raise IndexError("An id is not in the vocabulary")
        content, offsets = from_binary(tokens)
        return to_binary(content, offsets[lengths_to_offsets(lengths)])

    @cached_property
    def _pairs(self) -> MergeRankTable:
        return MergeRankTable(self.ranks)

    def _encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        content, offsets = from_binary(pa.array(pieces, pa.binary()))
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Merged ids are written in place, at the start of each piece's span of byte ids.
        ids = self._byte_ids[content]
        n_ids = np.ones(len(pieces), np.int64)

        piece_ranks = np.array(
            [self.ranks.get(piece, -1) for piece in pieces], np.int32
        )
        ids[starts[piece_ranks >= 0]] = piece_ranks[piece_ranks >= 0]
        buckets = np.where(
            piece_ranks >= 0, -1, np.searchsorted(BUCKET_WIDTHS, lengths)
        )
        for bucket in range(len(BUCKET_WIDTHS)):
            members = np.flatnonzero(buckets == bucket)
            unmerged = ids[expand_spans(starts[members], lengths[members])]
            matrix = pad_rows(unmerged, lengths[members], width=1, fill=self._padding)
            for rows, merged in self._merge_rows(matrix):
                is_token = merged != self._padding
                finished = members[rows]
                n_ids[finished] = is_token.sum(axis=1)
                ids[expand_spans(starts[finished], n_ids[finished])] = merged[is_token]
        for piece_idx in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = self._merge_long(pieces[piece_idx])
            n_ids[piece_idx] = len(merged)
            ids[starts[piece_idx] : starts[piece_idx] + len(merged)] = merged
        return pa.ListArray.from_arrays(
            lengths_to_offsets(n_ids), ids[expand_spans(starts, n_ids)]
        )

    def _merge_rows(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply all BPE merges to padded rows, yielding row indices and tokens as rows finish."""
        # Pad both sides so that every mergeable pair has two neighbours.
        tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=self._padding)
        ranks = self._pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        row_ids = np.arange(len(tokens))
        while len(row_ids):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(row_ids)), merge_pos]
            can_merge = merged != _NO_MERGE
            yield row_ids[~can_merge], tokens[~can_merge]
            row_ids = row_ids[can_merge]
            merge_pos = merge_pos[can_merge]
            merged = merged[can_merge]
            tokens = tokens.compress(can_merge, axis=0)
            ranks = ranks.compress(can_merge, axis=0)

            before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
            tokens = np.where(before_merge, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(row_ids))
            tokens[rows, merge_pos] = merged
            ranks[rows, merge_pos - 1] = self._pairs.ranks(
                tokens[rows, merge_pos - 1], merged
            )
            ranks[rows, merge_pos] = self._pairs.ranks(
                merged, tokens[rows, merge_pos + 1]
            )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges using a heap, for pieces too long for one matrix pass per merge."""
        size = len(piece)
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {start + 1: start for start in range(size)}
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < size:
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (rank := self.ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(size):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if (
                end_by_start.get(start) == boundary
                and end_by_start.get(boundary) == end
            ):
                del end_by_start[boundary], start_by_end[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self.ranks[piece[start:end]] for start, end in end_by_start.items()]


def text_encoder(
    ranks: Mapping[bytes, int], pattern: str
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts to token ids, using a word cache where it is safe.

    Caching requires that no piece crosses a word boundary, which is only known for `SPLIT_PATTERN`.
    """
    tokenizer = ByteBpe(ranks, pattern)
    if pattern == SPLIT_PATTERN:
        return WordCache(tokenizer.encode).encode
    return lambda texts: tokenizer.encode(texts.to_pylist())


def encode_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    id_col: str = "doc_id",
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document without a shuffle, returning `doc_id` and the token array `ids`.

    `round_trip` adds `decoded` as `decode_documents` would, but without a second Python worker for
    each task.

    Null and empty texts produce empty arrays. Texts and pieces have no length limit. Rank ties are
    broken by merging the leftmost pair first. Each input row produces one output row, even if its
    id is null or duplicated, so empty input returns no rows. Other columns are ignored.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, text_encoder, tokenizer.ranks, tokenizer.pattern
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = get_encoder()(texts)
        return [ids, tokenizer.decode(ids)] if round_trip else [ids]

    doc_id = F.col(id_col).alias("doc_id")
    output_schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return map_arrow_columns(
        docs, [doc_id], [sanitize_text(text_col)], encode, output_schema
    )


def decode_documents(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode `ids` to bytes, adding or replacing the `decoded` column.

    Null `ids` decode to empty bytes, and an out-of-vocabulary id fails the job. The result is
    binary because a token sequence may end in the middle of a multi-byte character.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for rows in slice_by_size(from_lists(ids)[1], _IDS_PER_BATCH):
                yield tokenizer.decode(ids[rows])

    return encoded.withColumn("decoded", decode("ids"))
