"""Random draws that are a pure function of a row's key.

Unlike ``rand`` and ``sample``, they do not depend on partitioning or row order, so a rerun, a
retried task or a different batching draws the same values. A null key draws null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tracecost.functions.times import MICROS_PER_SECOND

# Each call gets one draw for each of these; under xxHash64 the position is added to the seed.
PURPOSES = ("select", "duration", "buffer", "error_type")


@dataclass(frozen=True)
class XxHashDraws:
    """Independent draws from xxHash64. Time spans are whole milliseconds."""

    seed: int = 42

    def _below(self, bound: int, key: str, purpose: str) -> str:
        # The seed is hashed as data, so its width matters: it must stay a 32-bit integer.
        seed = f"CAST({self.seed + PURPOSES.index(purpose)} AS INT)"
        return f"IF({key} IS NULL, NULL, pmod(xxhash64({key}, {seed}), {bound}))"

    def uniform(self, key: str, purpose: str = "select") -> Column:
        """A number in [0, 1)."""
        return expr(f"{self._below(1_000_000, key, purpose)} / 1e6")

    def micros(self, key: str, purpose: str, seconds: tuple[float, float]) -> Column:
        """Microseconds, uniform between two bounds given in seconds."""
        low, high = (round(bound * 1000) for bound in seconds)
        return expr(f"({low} + {self._below(max(high - low, 1), key, purpose)}) * 1e3")


@dataclass(frozen=True)
class Crc32Draws:
    """Draws from the CRC-32 of ``seed:purpose:key``, which any tool with zlib can reproduce.

    Each draw is uniform, but CRC-32 is affine, so the draws of one key are tied to each other:
    at low rates the selected calls share an error type. Prefer `XxHashDraws` for new data sets.
    """

    seed: int = 42

    def _fraction(self, key: str, purpose: str) -> str:
        return f"(crc32(CAST(concat('{self.seed}:{purpose}:', {key}) AS BINARY)) / {2**32}D)"

    def uniform(self, key: str, purpose: str = "select") -> Column:
        """A number in [0, 1)."""
        return expr(self._fraction(key, purpose))

    def micros(self, key: str, purpose: str, seconds: tuple[float, float]) -> Column:
        """Microseconds with their fraction, uniform between two bounds given in seconds."""
        low, high = (round(bound * MICROS_PER_SECOND) for bound in seconds)
        return expr(f"{low} + {high - low} * {self._fraction(key, purpose)}")


Draws = XxHashDraws | Crc32Draws


def is_holdout(key: str) -> Column:
    """True for the fixed fifth of keys that models are evaluated on and never trained on."""
    return expr(f"crc32(CAST({key} AS BINARY)) % 5 = 0")
