"""Words of a text and stable 64-bit hashes of words and word shingles, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; other letters stay as they are."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordHashes(dict):
    """Hash per word, remembered while the table stays below ``limit`` entries."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, found: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of the words of each text, hashing each different word once and keeping none."""
    if not len(texts):
        return []
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    coded = split.flatten().dictionary_encode()
    # Taken over as one NumPy array: a list made by Arrow wraps each word in an object of its own first.
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    own = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
    found = np.split(own[coded.indices.to_numpy()], np.cumsum(pc.list_value_length(split).to_numpy())[:-1])
    # A text without words is split into one empty piece.
    none = pc.equal(pc.binary_length(pc.list_element(split, 0)), 0).to_pylist()
    return [hashes[:0] if empty else hashes for hashes, empty in zip(found, none, strict=True)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order and remainders look random."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole sequence, if it is shorter."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    last = len(hashes) - size + 1
    run = np.full(last, np.uint64(size))
    for k in range(size):
        run = run * _STEP + hashes[k:k + last]
    found = np.sort(mix(run))  # np.unique builds a hash table first, which takes longer for a single text
    return found[np.append(True, found[1:] != found[:-1])]
