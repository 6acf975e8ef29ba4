"""Geohash cells as pure column arithmetic.

A geohash of ``n`` characters interleaves ``5n/2`` longitude and latitude
bits, longitude first. Each coordinate's bits are the index of its cell on a
regular grid, so the code is ``floor`` arithmetic, a Morton interleave and a
base-32 lookup; no Python runs per row. The grid index is corrected against
the exact cell edges so points on an edge land where bisection puts them.

The expression is generated as SQL text. Intermediate values are bound to
lambda variables (``transform(array(x), v -> ...)[0]``), so a value used
several times appears once in the plan instead of being copied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Masks of the 64-bit Morton "spread" steps (bit k moves to bit 2k).
_SPREAD_STEPS = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


def _let(value: str, var: str, body: str) -> str:
    return f"transform(array({value}), {var} -> {body})[0]"


def _double(x: float) -> str:
    return f"{x!r}D"


def _grid_index(value: str, low: float, span: float, bits: int, tag: str) -> str:
    cells = 1 << bits
    step = span / cells  # exact: span is a small multiple of a power of two
    v, g = f"gh_{tag}_v", f"gh_{tag}_g"
    edge = f"({_double(low)} + CAST({g} AS DOUBLE) * {_double(step)})"
    fixed = (f"CASE WHEN {v} < {edge} THEN {g} - 1 "
             f"WHEN {v} >= {edge} + {_double(step)} THEN {g} + 1 ELSE {g} END")
    clamped = f"least(greatest({fixed}, 0L), {cells - 1}L)"
    guess = f"CAST(floor(({v} - {_double(low)}) / {_double(step)}) AS BIGINT)"
    return _let(value, v, _let(guess, g, clamped))


def _spread(value: str, tag: str) -> str:
    for i, (shift, mask) in enumerate(_SPREAD_STEPS):
        u = f"gh_{tag}_s{i}"
        value = _let(value, u, f"((shiftleft({u}, {shift}) | {u}) & {mask}L)")
    return value


def geohash_sql(lat: str, lon: str, precision: int = 8) -> str:
    """SQL text of the standard base-32 geohash of the expressions ``lat``, ``lon``."""
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    total = 5 * precision
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    x = _spread(_grid_index(lon, -180.0, 360.0, lon_bits, "x"), "x")
    y = _spread(_grid_index(lat, -90.0, 180.0, lat_bits, "y"), "y")
    if lon_bits == lat_bits:
        code = f"(shiftleft({x}, 1) | {y})"
    else:
        code = f"({x} | shiftleft({y}, 1))"
    c = "gh_code"
    chars = ", ".join(
        f"substr('{GEOHASH_ALPHABET}', CAST((shiftright({c}, {total - 5 * (i + 1)}) & 31L) + 1 AS INT), 1)"
        for i in range(precision))
    return (f"CASE WHEN {lat} IS NOT NULL AND {lon} IS NOT NULL "
            f"THEN {_let(code, c, f'concat({chars})')} END")


def geohash(lat: str, lon: str, precision: int = 8) -> Column:
    """Geohash of the columns named ``lat`` and ``lon`` (decimal degrees)."""
    return F.expr(geohash_sql(f"`{lat}`", f"`{lon}`", precision))
