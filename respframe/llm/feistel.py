"""Keyed permutations of the integers below any bound, using a Feistel network with cycle walking."""

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10


class Permuter:
    """A keyed permutation for each domain, with no fixed points. Set `backwards` to apply the inverse."""

    def __init__(self, key: bytes, backwards: bool = False):
        if len(key) < 16:
            raise ValueError("the key must have at least 16 bytes")
        self._key = hashlib.sha256(key).digest()
        self._step = -1 if backwards else 1

    def _walk(self, value: int, size: int, domain: str, rounds: range) -> int:
        """Cycle-walk: repeat the Feistel rounds until the value is below `size`. Reversing `rounds` inverts this."""
        half_bits = ((size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        n_bytes = half_bits // 8 + 1
        prefix = self._key + f"{domain}/{size:x}/".encode()
        while True:
            halves = [value >> half_bits, value & mask]
            for round_index in rounds:
                round_hash = hashlib.shake_256(
                    prefix
                    + bytes([round_index])
                    + halves[1 - round_index % 2].to_bytes(n_bytes)
                )
                halves[round_index % 2] ^= (
                    int.from_bytes(round_hash.digest(n_bytes)) & mask
                )
            if (value := halves[0] << half_bits | halves[1]) < size:
                return value

    def number(self, value: int, size: int, domain: str) -> int:
        """Map `value` in [0, `size`) to the adjacent value in a keyed cyclic ordering of that range."""
        position = self._walk(value, size, domain, range(_ROUNDS))
        return self._walk(
            (position + self._step) % size, size, domain, range(_ROUNDS)[::-1]
        )

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], domain: str
    ) -> list:
        """Map a sequence to another of the same format, keeping each symbol within the alphabet for its position."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), domain)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
