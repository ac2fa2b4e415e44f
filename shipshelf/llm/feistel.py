"""A keyed permutation of an integer range, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from dataclasses import dataclass
from hashlib import blake2b
from math import isqrt

NUM_ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """A permutation of ``range(size)``. Each pair of ``key`` (up to 64 bytes) and ``tweak`` gives an independent one."""

    key: bytes
    tweak: str
    size: int

    def shift(self, value: int, offset: int) -> int:
        """Return the value ``offset`` positions later in the keyed order, wrapping around at the end.

        Shifting by 1 is also a permutation, and unlike ``encrypt`` it has no fixed points.
        """
        return self.decrypt((self.encrypt(value) + offset) % self.size)

    def encrypt(self, value: int) -> int:
        modulus = isqrt(self.size - 1) + 1
        left, right = divmod(value, modulus)
        while True:
            for round_index in range(NUM_ROUNDS):
                left, right = (
                    right,
                    (left + self._scramble(round_index, right)) % modulus,
                )
            if left * modulus + right < self.size:
                return left * modulus + right

    def decrypt(self, value: int) -> int:
        modulus = isqrt(self.size - 1) + 1
        left, right = divmod(value, modulus)
        while True:
            for round_index in reversed(range(NUM_ROUNDS)):
                left, right = (
                    right - self._scramble(round_index, left)
                ) % modulus, left
            if left * modulus + right < self.size:
                return left * modulus + right

    def _scramble(self, round_index: int, half: int) -> int:
        return int.from_bytes(
            blake2b(
                f"{self.size}|{round_index}|{half}|{self.tweak}".encode(), key=self.key
            ).digest()
        )
