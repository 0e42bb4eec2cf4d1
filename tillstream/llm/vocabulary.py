"""Byte-level BPE vocabulary and the per-task encoder built from it."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillstream.llm.perfect_hash import PerfectHash
from tillstream.llm.tasks import to_list_array

# Standard pre-tokenization pattern for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each task clears its pre-token cache once the estimated size exceeds this limit.
_MEMO_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 140

_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id (also their merge rank), stored in flat arrays that are cheap to send to tasks."""

    tokens: pa.BinaryArray
    split_pattern: str
    index: PerfectHash
    slot_ids: np.ndarray
    merges: np.ndarray

    @classmethod
    def of(
        cls, tokens: Sequence[bytes], split_pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Build a vocabulary from distinct ``tokens``, deriving ``merges`` as (left, right, merged) id triples."""
        ids = {token: token_id for token_id, token in enumerate(tokens)}
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        merges = [
            (ids[token[:pos]], ids[token[pos:]], token_id)
            for token, token_id in ids.items()
            for pos in range(1, len(token))
            if token[:pos] in ids and token[pos:] in ids
        ]
        index = PerfectHash.of(tokens)
        slot_ids = np.argsort(index.slots(tokens)).astype(np.int32)
        return cls(
            pa.array(tokens, pa.binary()),
            split_pattern,
            index,
            slot_ids,
            np.array(merges, "i4").reshape(-1, 3),
        )

    @classmethod
    def read(cls, path: str | Path, split_pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local ``.tiktoken`` file with one Base64 token and rank per line. Ranks must be contiguous from 0."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if tokens_by_rank.keys() != set(range(len(lines))):
            raise ValueError(
                f"The ranks in {path} do not run from 0 to {len(lines) - 1}"
            )
        return cls.of(
            [tokens_by_rank[rank] for rank in range(len(lines))], split_pattern
        )

    def whole_ids(self, pieces: Sequence[bytes]) -> np.ndarray:
        """Return the token id of each piece, or -1 if it has no exact match in the vocabulary."""
        ids = self.slot_ids[self.index.slots(pieces)]
        is_token = pc.equal(
            self.tokens.take(ids), pa.array(pieces, pa.binary())
        ).to_numpy(zero_copy_only=False)
        return np.where(is_token, ids, _NO_TOKEN)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(in_range, ids, None))
        decoded = pc.binary_join(
            to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)


class Encoder:
    """Encodes text by exact token lookup, falling back to BPE merges. Caches pre-token ids as packed int32 values."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._split = regex.compile(vocabulary.split_pattern).findall
        self._byte_ids = vocabulary.whole_ids(
            [bytes([byte]) for byte in range(256)]
        ).tolist()
        left_ids, right_ids, merged_ids = vocabulary.merges.T.tolist()
        self._merges = dict(zip(zip(left_ids, right_ids), merged_ids))
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def __reduce__(self):
        return Encoder, (self._vocabulary,)

    def encode(self, texts: list[str]) -> pa.ListArray:
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        pretokenized = [self._split(text, concurrent=False) for text in texts]
        self._learn(list(set(chain.from_iterable(pretokenized)).difference(self._memo)))
        packed = [
            b"".join(map(self._memo.__getitem__, pieces)) for pieces in pretokenized
        ]
        return to_list_array(
            np.frombuffer(b"".join(packed), dtype=np.int32),
            [len(ids) // 4 for ids in packed],
        )

    def _learn(self, pieces: list[str]) -> None:
        encoded = [piece.encode() for piece in pieces]
        for piece, raw, token_id in zip(
            pieces, encoded, self._vocabulary.whole_ids(encoded).tolist()
        ):
            self._memo[piece] = array(
                "i", self._merge(raw) if token_id == _NO_TOKEN else [token_id]
            ).tobytes()
        self._memo_bytes += _CACHE_ENTRY_BYTES * len(pieces) + 3 * sum(
            map(len, encoded)
        )

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent tokens in O(n log n), lowest rank first, breaking ties from left to right.

        Tokens are stored in a doubly linked list with one sentinel shared by both ends. Heap entries
        invalidated by an earlier merge are skipped when popped (lazy deletion).
        """
        get_rank = self._merges.get
        ids = [*map(self._byte_ids.__getitem__, piece), _NO_TOKEN]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(ids)))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(ids)))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            merged_id, pos = heappop(heap)
            removed_pos = next_pos[pos]
            if get_rank((ids[pos], ids[removed_pos])) != merged_id:
                continue
            ids[pos], ids[removed_pos] = merged_id, _NO_TOKEN
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((ids[left], merged_id))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((merged_id, ids[right]))) is not None:
                heappush(heap, (rank, pos))
        return [token for token in ids if token != _NO_TOKEN]
