"""Language identification by comparing compressed sizes under per-language zstandard dictionaries."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard

from rolesift.llm.kernels.batches import as_strings, offsets, struct_array
from rolesift.llm.kernels.passages import CAPITAL, MARK, iter_passage_batches

UNDETERMINED = "und"
# Lower levels take the first match they find, which often costs more to encode than the literals it replaces.
COMPRESSION_LEVEL = 5
# Compress in blocks; otherwise back-references within the text would soon outweigh any dictionary.
BLOCK_BYTES = 1024


def iter_normalised_passages(texts: list[str]) -> Iterator[tuple[int, bytes]]:
    """Yield the row index and lower-case, space-terminated words of each passage that contains a letter."""
    for batch in iter_passage_batches(texts):
        is_letter = batch.kinds <= MARK
        keep_mask = is_letter | np.roll(is_letter, 1)
        normalised = (
            np.where(is_letter, batch.codes, ord(" "))
            .astype("<u4")[keep_mask]
            .tobytes()
            .decode("utf-32-le")
        )
        bounds = offsets(np.add.reduceat(keep_mask, batch.bounds[:-1], dtype=np.int32))
        for passage in np.flatnonzero(
            np.logical_or.reduceat(batch.kinds <= CAPITAL, batch.bounds[:-1])
        ):
            yield batch.rows[passage], normalised[
                bounds[passage] : bounds[passage + 1]
            ].encode()


def classify(
    texts: pa.Array, dictionaries: Mapping[str, bytes], min_margin: float
) -> pa.StructArray:
    """Return ``best_lang``, ``margin``, ``score`` and ``detected_lang`` per text. Ties go to the first language."""
    compressors = [_build_compressor(content) for content in dictionaries.values()]
    sizes = np.zeros((len(texts), max(len(compressors), 1)))
    for row, passage in (
        iter_normalised_passages(as_strings(texts)) if compressors else ()
    ):
        for start in range(0, len(passage), BLOCK_BYTES):
            block = passage[start : start + BLOCK_BYTES]
            sizes[row] += [
                len(compressor.compress(block)) for compressor in compressors
            ]

    ranked = np.sort(sizes, axis=1)
    is_known = ranked[:, 0] > 0
    best_langs = np.where(
        is_known,
        np.array([*dictionaries, UNDETERMINED], object)[sizes.argmin(axis=1)],
        UNDETERMINED,
    )
    margins = is_known * (
        1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(compressors) > 1 else 1.0
    )
    # Noise in a compressed size scales roughly with its square root.
    scores = is_known / np.exp(
        -2 * (ranked - ranked[:, :1]) / np.sqrt(ranked[:, :1] + 1)
    ).sum(axis=1)
    detected_langs = np.where(margins >= min_margin, best_langs, UNDETERMINED)
    return struct_array(
        best_lang=best_langs, margin=margins, score=scores, detected_lang=detected_langs
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )
