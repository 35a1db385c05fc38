"""What a ride costs by its distance and duration, learned from the trips, and fares that do not fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rounds of fitting; each leaves out the trips that the fit before it finds unusual.
ROUNDS = 4
# A fare is unusual for the fit beyond this many median misses.
UNUSUAL = 4
# A fare is suspect if it misses its expected amount by this many median misses.
SUSPECT = 12

# Hours and hundredths, in which terms are added up exactly, whatever the order of rows.
_EXACT = "decimal(38,8)"


def _terms() -> list[Column]:
    """The terms of the price: a base, the distance, and the hours under way."""
    hours = (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / 3.6e9
    return [F.lit(1.0), F.col("trip_distance"), hours]


def _price(weights: np.ndarray) -> Column:
    return sum((F.lit(float(w)) * term for w, term in zip(weights[1:], _terms()[1:], strict=True)), F.lit(float(weights[0])))


def _miss(expected: Column) -> Column:
    """How far the amount lies from `expected`, as a share of it in thousandths, 10 at most.

    A share has at most 10,001 values, so its exact median needs little memory at any size.
    """
    share = F.abs(F.col("total_amount") - expected) / F.greatest(F.abs(expected), F.lit(1.0))
    return F.least(F.round(share, 3), F.lit(10.0))


def _median_miss(trips: DataFrame, expected: Column) -> float:
    return trips.select(F.percentile(_miss(expected), F.lit(0.5))).first()[0] or 0.0


def learned_prices(trips: DataFrame) -> np.ndarray | None:
    """Base price, price per unit of distance and per hour, by least squares without unusual trips.

    Each round is one pass that adds up nine products; None if no trip has an amount, a distance and both times.
    """
    terms = _terms()
    typical = trips.select(*[F.percentile(F.least(F.greatest(F.round(c, 1), F.lit(-1e3)), F.lit(1e3)), F.lit(0.5)) for c in ("total_amount", "trip_distance")]).first()
    if typical[0] is None:
        return None
    # At first, trips count whose amount lies within a tenth to ten times of the typical one.
    usual = F.col("total_amount").between(min(typical[0] / 10, typical[0] * 10), max(typical[0] / 10, typical[0] * 10))
    weights = np.array([typical[0], 0.0, 0.0])
    for _ in range(ROUNDS):
        products = [F.sum((a * b).try_cast(_EXACT)).cast("double") for i, a in enumerate(terms) for b in [*terms[i:], F.col("total_amount")]]
        sums = trips.where(usual).select(*products).first()
        if sums[0] is None:
            break
        (n, d, h, y, dd, dh, dy, hh, hy) = sums
        weights = np.linalg.lstsq(np.array([[n, d, h], [d, dd, dh], [h, dh, hh]]), np.array([y, dy, hy]), rcond=None)[0]
        expected = _price(weights)
        usual = _miss(expected) <= UNUSUAL * max(_median_miss(trips, expected), 0.001)
    return weights


def suspect_fares(trips: DataFrame) -> DataFrame:
    """Each trip's expected amount, to the cent, and whether its own does not fit.

    Both are null for a trip without amount, distance, pickup or drop-off time, or with a number that is not
    finite. `trips` is read several times, so it should be a stored table.
    """
    numbers = [F.col(name).isNotNull() & (F.abs(name) < float("inf")) for name in ("total_amount", "trip_distance")]
    known = numbers[0] & numbers[1] & F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
    whole = trips.where(known)
    weights = learned_prices(whole)
    if weights is None:
        expected, suspect = F.lit(None).cast("double"), F.lit(None).cast("boolean")
    else:
        expected = F.round(_price(weights), 2)
        suspect = _miss(expected) > min(SUSPECT * max(_median_miss(whole, expected), 0.01), 1.5)
    return trips.select(
        "seq", "trip_id", "total_amount",
        F.when(known, expected).alias("expected_amount"), F.when(known, suspect).alias("suspect"),
    )
