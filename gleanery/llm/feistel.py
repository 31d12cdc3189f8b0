"""A keyed permutation of the integers in ``[0, bound)``, for any bound."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from math import isqrt

_FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class KeyedPermutation:
    """A cyclic permutation that moves each integer below a bound ``step`` positions along a key-dependent order.

    The order comes from a Feistel network with cycle walking (Black and Rogaway, "Ciphers with Arbitrary Finite
    Domains", 2002). The order forms a single cycle, so no value maps to itself. Negating ``step`` gives the inverse.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def __call__(self, value: int, bound: int, tweak: str) -> int:
        """Permute ``value`` within ``[0, bound)``. Each ``tweak`` selects an independent permutation."""
        seed = hashlib.sha3_256(self.key).digest() + f"{tweak}\0{bound:x}\0".encode()
        position = _cycle_walk(value, bound, seed, 1)
        return _cycle_walk((position + self.step) % bound, bound, seed, -1)


def _cycle_walk(value: int, bound: int, seed: bytes, direction: int) -> int:
    """Encrypt (1) or decrypt (-1) over the smallest square domain covering ``bound``, until the result is in range."""
    modulus = isqrt(bound - 1) + 1
    digest_size = modulus.bit_length() // 8 + 9
    while True:
        halves = list(divmod(value, modulus))
        for round_index in range(_FEISTEL_ROUNDS)[::direction]:
            mask = hashlib.shake_256(
                seed + f"{round_index}:{halves[1 - round_index % 2]:x}".encode()
            ).digest(digest_size)
            halves[round_index % 2] = (
                halves[round_index % 2] + direction * int.from_bytes(mask)
            ) % modulus
        value = halves[0] * modulus + halves[1]
        if value < bound:
            return value
