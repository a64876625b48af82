"""Deterministic random values derived from a seed and a row number.

``rand(seed)`` depends on the number of partitions. These expressions hash the seed, a stream
name and the row number, so results are reproducible across partitionings and task retries.
"""

import string
import zlib
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, shiftrightunsigned, xxhash64

from evenkeel.functions.columns import ColumnOrName

LOWERCASE = string.ascii_lowercase
ALPHANUMERIC = string.ascii_letters + string.digits

_FRACTION_BITS = 53
_ID_HALF_BITS = 31
_ID_MIXING_STEPS = 4


@dataclass(frozen=True)
class SeededRandom:
    """Seeded random column generator. ``row`` is one or more SQL expressions identifying a row.

    Each ``stream`` name selects an independent random stream. ``indices`` select further
    independent values within a stream, such as one for each element of an array.
    """

    seed: int
    row: str = "row_no"

    def integer(
        self, stream: str, low: int, high: int, *indices: ColumnOrName
    ) -> Column:
        """Return a uniform random integer in ``[low, high)``."""
        if low >= high:
            raise ValueError(f"no whole number lies from {low} to below {high}")
        return pmod(self._bits(stream, indices), lit(high - low)) + low

    def uniform(self, stream: str, high: float, *indices: ColumnOrName) -> Column:
        """Return a uniform random double in ``[0, high)``."""
        if not high > 0:
            raise ValueError(f"no number lies from 0 to below {high}")
        mantissa = shiftrightunsigned(self._bits(stream, indices), 64 - _FRACTION_BITS)
        return mantissa * (high / 2**_FRACTION_BITS)

    def chance(self, stream: str, probability: float, *indices: ColumnOrName) -> Column:
        """Return a boolean column that is true with the given probability."""
        if not 0 <= probability <= 1:
            raise ValueError(f"a probability lies from 0 to 1, got {probability}")
        return self.uniform(stream, 1.0, *indices) < probability

    def text(self, stream: str, length: int, alphabet: str = LOWERCASE) -> Column:
        """Return a string of ``length`` characters, each sampled uniformly from ``alphabet``."""
        if length < 1 or not alphabet.isalnum():
            raise ValueError(
                "need a positive length and an alphabet of letters and digits"
            )
        char_exprs = (
            f"split('{alphabet}', '')"
            f"[int(pmod(xxhash64({self._hash(stream, self.row)}, {i}), {len(alphabet)}))]"
            for i in range(length)
        )
        return expr(f"concat({', '.join(char_exprs)})")

    def unique_id(self, stream: str) -> Column:
        """Return a pseudorandom ID below 2**62, unique for each row number below 2**62.

        Uses a Feistel network: every round is invertible, so the mapping is bijective.
        """
        mask = 2**_ID_HALF_BITS - 1
        high = f"shiftright(bigint({self.row}), {_ID_HALF_BITS})"
        low = f"({self.row}) & {mask}"
        for round_index in range(_ID_MIXING_STEPS):
            high, low = (
                low,
                f"({high}) ^ ({self._hash(f'{stream} {round_index}', low)} & {mask})",
            )
        return expr(f"shiftleft({high}, {_ID_HALF_BITS}) | ({low})")

    def _bits(self, stream: str, indices: tuple[ColumnOrName, ...]) -> Column:
        bits = expr(self._hash(stream, self.row))
        return xxhash64(bits, *indices) if indices else bits

    def _hash(self, stream: str, operand: str) -> str:
        return f"xxhash64(xxhash64({self.seed:d}L, {zlib.crc32(stream.encode())}L), {operand})"
