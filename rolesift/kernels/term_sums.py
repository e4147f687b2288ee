"""Pre-aggregate term frequencies within a task, so that it emits a few numeric arrays instead of a row per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 32 << 20


def chunk_batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Buffer consecutive batches into tables of at least ``size`` bytes. The last table may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def count_term_frequencies(
    lists: pa.ListArray, terms: pa.StringArray
) -> pa.StructArray:
    """Return each list's ``term_ids`` (ascending indices into ``terms``) and their frequencies, ``tfs``."""
    rows, term_ids = _find_term_indices(lists, terms)
    keys, tfs = np.unique(rows << 32 | term_ids, return_counts=True)
    offsets = np.searchsorted(keys >> 32, np.arange(len(lists) + 1)).astype(np.int32)
    fields = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (keys, tfs)
    ]
    return pa.StructArray.from_arrays(fields, ["term_ids", "tfs"])


def tally_chunks(bags: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode ``terms`` and sum ``tf`` by key and term within each chunk of ``(key, terms, tf)`` rows."""
    for chunk in chunk_batches(bags, CHUNK_BYTES):
        terms = pc.unique(pc.list_flatten(chunk["terms"]))
        keys, groups, term_ids, sums = _sum_term_frequencies(chunk, terms)
        for batch in pa.table(
            [groups, term_ids, sums], ["group", "place", "tf"]
        ).to_batches(1 << 16):
            yield pa.record_batch(
                [keys.take(batch[0]), terms.take(batch[1]), batch[2]],
                ["key", "term", "tf"],
            )


def vectorise_chunks(
    bags: Iterable[pa.RecordBatch], terms: pa.StringArray
) -> Iterator[pa.RecordBatch]:
    """Aggregate like ``tally_chunks`` for ``terms`` only, emitting a sparse vector (``places``, ``tfs``) per key."""
    for chunk in chunk_batches(bags, CHUNK_BYTES):
        yield _build_vector_batch(*_sum_term_frequencies(chunk, terms))


def add_neighbours(vectors: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial vectors from ``vectorise_chunks`` by key. The input must be sorted by key."""
    pending = []
    for batch in vectors:
        table = pa.Table.from_batches([*pending, batch])
        keys, groups = _dictionary_encode(table["key"])
        term_ids, tfs = (
            pc.list_flatten(table[name]).to_numpy() for name in ("places", "tfs")
        )
        summed = _build_vector_batch(
            keys,
            *_sum_pairs(
                np.repeat(groups, _list_lengths(table["places"])), term_ids, tfs
            ),
        )
        last_index = max(len(summed) - 1, 0)
        pending = [summed.take(np.arange(last_index, len(summed)))]
        yield summed[:last_index]
    yield from pending


def _sum_term_frequencies(
    bags: pa.Table, terms: pa.StringArray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    keys, groups = _dictionary_encode(bags["key"])
    rows, term_ids = _find_term_indices(bags["terms"], terms)
    return keys, *_sum_pairs(groups[rows], term_ids, bags["tf"].to_numpy()[rows])


def _sum_pairs(
    groups: np.ndarray, places: np.ndarray, tfs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum ``tfs`` by (group, term index) and return the pairs in ascending order, dropping zero sums."""
    pairs = groups << 32 | places
    if (tfs == 1).all():
        pairs, sums = np.unique(pairs, return_counts=True)
    else:
        pairs, inverse = np.unique(pairs, return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, inverse, tfs)
        pairs, sums = pairs[sums != 0], sums[sums != 0]
    return pairs >> 32, pairs.astype(np.int32), sums


def _build_vector_batch(
    keys: pa.Array, groups: np.ndarray, places: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    offsets = np.append(starts, len(groups)).astype(np.int32)
    lists = (pa.ListArray.from_arrays(offsets, values) for values in (places, sums))
    return pa.record_batch(
        [keys.take(groups[starts]), *lists], ["key", "places", "tfs"]
    )


def _find_term_indices(
    lists: pa.ListArray | pa.ChunkedArray, terms: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term index of each list element found in ``terms``."""
    term_ids = pc.index_in(pc.list_flatten(lists), terms).fill_null(-1).to_numpy()
    is_known = term_ids >= 0
    return (
        np.repeat(np.arange(len(lists)), _list_lengths(lists))[is_known],
        term_ids[is_known],
    )


def _list_lengths(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _dictionary_encode(keys: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    encoded = keys.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
