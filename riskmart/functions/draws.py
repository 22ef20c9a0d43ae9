"""Deterministic pseudorandom values derived from a seed and a row key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import array, date_add, expr, get, lit, pmod

from riskmart.functions.clock import time_literal
from riskmart.schemas import MONEY_TYPE

_PROBABILITY_RESOLUTION = 10**12


@dataclass(frozen=True)
class SeededRandom:
    """Generator of uniform random values for rows identified by the ``row_key`` expression.

    Each value is a hash of the seed, the row key and a ``salt``; different salts give independent
    values. Unlike ``rand(seed)``, results are stable across repartitioning and task retries.
    """

    seed: int
    row_key: str

    def ticket(self, salt: str) -> Column:
        """Return a random 64-bit integer, usable as a random sort key."""
        return expr(f"xxhash64({self.seed}L, {self.row_key}, '{salt}')")

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer from ``low`` to ``high``, inclusive."""
        return pmod(self.ticket(salt), lit(high - low + 1)) + low

    def chance(self, salt: str, probability: float) -> Column:
        """Return a boolean that is true with the given probability."""
        return self.integer(salt, 0, _PROBABILITY_RESOLUTION - 1) < round(
            probability * _PROBABILITY_RESOLUTION
        )

    def choice(self, salt: str, options: Sequence[str | Column]) -> Column:
        """Choose one of the given strings or columns at random."""
        return get(array(*map(lit, options)), self.integer(salt, 0, len(options) - 1))

    def money(self, salt: str, low: int, high: int) -> Column:
        """Return a random amount with two decimal places from ``low`` to ``high``, inclusive."""
        return (
            self.integer(salt, low * 100, high * 100).cast("decimal(20,0)") / 100
        ).cast(MONEY_TYPE)

    def day(self, salt: str, start: date, end: date) -> Column:
        """Return a random date from ``start`` to ``end``, inclusive."""
        offset = self.integer(salt, 0, (end - start).days).cast("int")
        return date_add(expr(f"DATE '{start}'"), offset)

    def time(self, salt: str, start: datetime, end: datetime) -> Column:
        """Return a random timestamp in ``[start, end)`` at one-second resolution."""
        seconds = self.integer(salt, 0, (end - start) // timedelta(seconds=1) - 1)
        return time_literal(start) + expr("INTERVAL 1 SECOND") * seconds
