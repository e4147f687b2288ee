"""Pack texts into a single code point array for vectorised word splitting and hashing."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np

from rolesift.llm.kernels.batches import offsets

# Character classes. Those up to MARK form natural-language words; those up to DIGIT form alphanumeric words.
LETTER, CAPITAL, MARK, DIGIT, SPACE, LINE_END, STOP, SYMBOL = range(8)
CHAR_CLASS_COUNT = 8
# Sentence punctuation. All other punctuation is classified as SYMBOL.
PUNCTUATION_CHARACTERS = ".,;:!?…。，、；：！？"

PASSAGE_CHARACTERS = 1 << 17
_PASSAGE_PATTERN = re.compile(rf".{{1,{PASSAGE_CHARACTERS}}}\S{{0,1000}}", re.DOTALL)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class PassageBatch:
    """A batch of text chunks, lowercased and concatenated with a newline after each."""

    def __init__(
        self, rows: Iterable[int], places: Iterable[int], texts: Iterable[str]
    ):
        self.rows = np.array(rows)
        self.places = np.array(places)
        self.bounds = offsets([len(text) + 1 for text in texts])
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        unique_codes = np.flatnonzero(np.bincount(code_points))
        class_lookup = np.zeros(unique_codes[-1] + 1, np.uint8)
        lowercase_lookup = np.zeros(unique_codes[-1] + 1, "<u4")
        class_lookup[unique_codes] = [
            _classify_char(chr(code)) for code in unique_codes
        ]
        lowercase_lookup[unique_codes] = [
            ord(chr(code).lower()[0]) for code in unique_codes
        ]
        self.kinds = class_lookup[code_points]
        self.codes = lowercase_lookup[code_points]
        self._sums = self._inverses = None

    def __len__(self) -> int:
        return len(self.rows)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the alphanumeric runs in the same format as ``spans``."""
        return self.spans(self.kinds <= DIGIT)

    def spans(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and passage index of each True run in ``mask``, which must be False at newlines."""
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return (
            starts,
            ends,
            np.repeat(
                np.arange(len(self)), np.diff(np.searchsorted(starts, self.bounds))
            ),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a polynomial hash of each span using prefix sums."""
        if self._sums is None:
            powers = np.cumprod(np.full(len(self.codes), _HASH_BASE, np.uint64))
            self._sums = np.concatenate(
                [np.zeros(1, np.uint64), np.cumsum(powers * self.codes)]
            )
            self._inverses = np.cumprod(
                np.full(len(self.codes), _HASH_BASE_INVERSE, np.uint64)
            )
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def iter_passage_batches(texts: Iterable[str]) -> Iterator[PassageBatch]:
    """Yield the texts as passage batches with a bounded number of characters.

    Each text is one passage unless it exceeds ``PASSAGE_CHARACTERS``, in which case it is split at whitespace.
    Empty texts produce no passages.
    """
    buffer, num_chars = [], 0
    for row, text in enumerate(texts):
        for passage in _PASSAGE_PATTERN.finditer(text):
            buffer.append((row, passage.start(), passage[0]))
            num_chars += len(passage[0])
            if num_chars >= PASSAGE_CHARACTERS:
                yield PassageBatch(*zip(*buffer))
                buffer, num_chars = [], 0
    if buffer:
        yield PassageBatch(*zip(*buffer))


def mix_hashes(hashes: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Apply a salted bit-mixing function to the hashes."""
    mixed = hashes * np.uint64(_HASH_BASE_INVERSE) + np.asarray(salt).astype(np.uint64)
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(_HASH_BASE)


def slots(hashes: np.ndarray, salt: int, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in a table of 2 ** bits entries."""
    return (mix_hashes(hashes, salt) >> np.uint64(64 - bits)).view(np.int64)


def _classify_char(character: str) -> int:
    if character.isalpha():
        return CAPITAL if character.isupper() else LETTER
    if character.isspace():
        return LINE_END if character == "\n" else SPACE
    if character in PUNCTUATION_CHARACTERS:
        return STOP
    return {"M": MARK, "N": DIGIT}.get(unicodedata.category(character)[0], SYMBOL)
