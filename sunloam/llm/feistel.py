"""Keyed permutations of integer ranges of any size, built on a Feistel network."""

import hashlib
import math
from collections.abc import Iterable, Sequence

NUM_ROUNDS = 10


class FeistelCipher:
    """A keyed permutation of ``range(size)`` for each size and tweak; ``inverse`` reverses it."""

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._direction = -1 if inverse else 1

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Return the next value in a keyed cycle over the whole range, avoiding fixed points."""
        position = self._walk(value, size, tweak, range(NUM_ROUNDS), 1)
        return self._walk(
            (position + self._direction) % size,
            size,
            tweak,
            range(NUM_ROUNDS)[::-1],
            -1,
        )

    def permute_digits(
        self, digits: Sequence[int], bases: Sequence[int], tweak: str
    ) -> list[int]:
        """Permute a mixed-radix number, given its digits and their bases."""
        value = 0
        for digit, base in zip(digits, bases, strict=True):
            value = value * base + digit
        value = self.permute(value, math.prod(bases), tweak)
        result = []
        for base in reversed(bases):
            value, digit = divmod(value, base)
            result.append(digit)
        return result[::-1]

    def _walk(
        self, value: int, size: int, tweak: str, rounds: Iterable[int], sign: int
    ) -> int:
        """Cycle-walk the network over a square domain until the result is below ``size``."""
        modulus = math.isqrt(size - 1) + 1
        digest_size = modulus.bit_length() // 8 + 9
        while True:
            halves = list(divmod(value, modulus))
            for round_index in rounds:
                message = f"{round_index}:{size:x}:{halves[1 - round_index % 2]:x}:{tweak}".encode()
                round_output = int.from_bytes(
                    hashlib.shake_256(self._key + message).digest(digest_size)
                )
                halves[round_index % 2] = (
                    halves[round_index % 2] + sign * round_output
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < size:
                return value
