"""A keyed permutation of the integers in ``[0, size)``, for any domain size."""

import hashlib
from dataclasses import dataclass, field
from math import isqrt

_ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """A cycle-walking Feistel network over the smallest perfect square that covers the domain.

    The construction is from Black and Rogaway, "Ciphers with arbitrary finite domains" (2002), with keyed BLAKE2b as
    the round function.

    Attributes:
        key: A secret key of 16 to 64 bytes.
        inverse: Whether to apply the inverse permutation.
    """

    key: bytes = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not 16 <= len(self.key) <= 64:
            raise ValueError("the key must have 16 to 64 bytes")

    def __call__(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value``. Each combination of ``size`` and ``tweak`` defines a separate permutation."""
        modulus = isqrt(size - 1) + 1

        def round_function(round_idx: int, half: int) -> int:
            return int.from_bytes(
                hashlib.blake2b(
                    f"{size} {round_idx} {half} {tweak}".encode(), key=self.key
                ).digest()
            )

        while True:
            left, right = divmod(value, modulus)
            if self.inverse:
                for round_idx in reversed(range(_ROUNDS)):
                    left, right = (
                        right - round_function(round_idx, left)
                    ) % modulus, left
            else:
                for round_idx in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value
