"""SimHash fingerprints of word shingles (Charikar, 2002)."""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from rolesift.llm.kernels.batches import SLICE_SIZE, as_bytes

HASH_SEED = 42
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,%d}\S*" % SLICE_SIZE, re.DOTALL)


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the 64-bit SimHash of each text as a signed integer."""
    return pa.array(
        np.array(
            [fingerprint(text, shingle_words) for text in as_bytes(texts)], np.uint64
        ).view(np.int64)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a SimHash by strict bitwise majority over the shingle hashes. Long texts are processed in chunks."""
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        # bytes.lower() and bytes.split() only handle ASCII letters and ASCII whitespace.
        words += chunk[0].lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
        del words[: len(hashes)]
    if not num_shingles:
        return xxh64_intdigest(b" ".join(words), HASH_SEED) if words else 0
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )
