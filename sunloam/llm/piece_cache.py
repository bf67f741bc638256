"""Per-task cache that avoids re-encoding repeated pieces of text."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

from sunloam.llm.arrays import Ragged

MAX_CACHE_BYTES = 32 << 20


class PieceCache:
    """Cache of token ids by text piece, cleared when its size exceeds ``max_bytes``."""

    def __init__(
        self, encode: Callable[[pa.Array], Ragged], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def ids(self, pieces: pa.Array) -> Ragged:
        """Return the token ids of each piece, encoding only the cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        dict_encoded = pieces.cast(pa.large_binary()).dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        # Build the hash table on the batch and probe it with the cache to keep the table small.
        batch_indices = pc.index_in(self._pieces, distinct_pieces)
        cache_indices = pc.inverse_permutation(
            batch_indices, max_index=len(distinct_pieces)
        )[: len(distinct_pieces)]
        is_miss = cache_indices.is_null()
        if cache_indices.null_count:
            new_pieces = distinct_pieces.filter(is_miss)
            new_indices = pa.arange(
                len(self._pieces), len(self._pieces) + len(new_pieces)
            ).cast(cache_indices.type)
            cache_indices = pc.replace_with_mask(cache_indices, is_miss, new_indices)
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._ids = pa.concat_arrays([self._ids, self._encode(new_pieces).lists()])
        return Ragged.of_lists(self._ids.take(cache_indices).take(dict_encoded.indices))

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
