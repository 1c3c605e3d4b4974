"""Words of a text as 64-bit numbers, the same on every machine."""

from __future__ import annotations

import numpy as np
import xxhash

# Words remembered before a worker starts afresh (about 150 bytes each).
REMEMBERED = 200_000


class WordNumbers(dict):
    """Looks up the number of a word given as bytes; each distinct word is hashed once."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number

    def of(self, text: str) -> np.ndarray:
        """Numbers of the words of a whole text, with A-Z in lower case.

        Words are runs of anything but ASCII white space.
        """
        if len(self) > REMEMBERED:
            self.clear()
        words = text.encode("utf-8", "replace").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit permutation that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))
