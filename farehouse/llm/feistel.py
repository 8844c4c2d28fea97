"""Keyed permutations of arbitrary integer ranges, using a Feistel network with cycle walking.

The construction follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains".
"""

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10


class Permutation:
    """A keyed permutation of ``range(size)``, domain-separated by ``purpose`` and ``size``."""

    def __init__(self, key: bytes, purpose: str, size: int):
        self._size = size
        self._half_bits = max(math.ceil((size - 1).bit_length() / 2), 1)
        self._seed = hashlib.sha256(key).digest() + f"{purpose} {size:x} ".encode()

    def shift(self, value: int, offset: int) -> int:
        """Return the value ``offset`` positions later in the permuted order, wrapping around.

        Shifting by one gives a permutation that, unlike plain encryption, has no fixed points.
        """
        return self._walk((self._walk(value, True) + offset) % self._size, False)

    def _walk(self, value: int, forward: bool) -> int:
        value = self._network(value, forward)
        while value >= self._size:
            value = self._network(value, forward)
        return value

    def _network(self, value: int, forward: bool) -> int:
        bits = self._half_bits
        left, right = divmod(value, 1 << bits)
        for round_idx in range(_ROUNDS) if forward else reversed(range(_ROUNDS)):
            digest = hashlib.shake_256(
                self._seed + b"%d %x" % (round_idx, right)
            ).digest(bits // 8 + 1)
            left, right = right, left ^ (int.from_bytes(digest) % (1 << bits))
        return right << bits | left


def permute_characters(
    key: bytes, purpose: str, text: str, alphabets: Sequence[str], offset: int
) -> str:
    """Apply a format-preserving permutation that keeps each character within its own alphabet.

    Characters outside all of the alphabets are left unchanged.
    """
    char_alphabets = [
        next((alphabet for alphabet in alphabets if char in alphabet), char)
        for char in text
    ]
    value = 0
    for char, alphabet in zip(text, char_alphabets):
        value = value * len(alphabet) + alphabet.index(char)
    value = Permutation(key, purpose, math.prod(map(len, char_alphabets))).shift(
        value, offset
    )
    result = []
    for alphabet in reversed(char_alphabets):
        value, digit = divmod(value, len(alphabet))
        result.append(alphabet[digit])
    return "".join(reversed(result))
