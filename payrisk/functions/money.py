"""Exact money arithmetic.

An exact amount is a struct of parts that are summed apart, each wide enough for
billions of rows: decimals with MONEY_SCALE places for all usual amounts, and others
for digits after those and for very large amounts. Sums are therefore independent of
row order and partitioning, and no finite amount makes one fail.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from payrisk.params import MONEY_SCALE

#: Parts of an exact amount: digits up to MONEY_SCALE places; those after them; amounts from
#: LARGE on; amounts from HUGE on or below TINY, which are summed as doubles.
PARTS = {"plain": f"decimal(38,{MONEY_SCALE})", "fine": "decimal(38,36)", "large": "decimal(38,0)", "beyond": "double"}

#: Type of exact amounts.
UNITS = f"struct<{', '.join(f'{name}: {kind}' for name, kind in PARTS.items())}>"

LARGE, HUGE, TINY = 1e20, 1e29, 1e-19


def to_units(amount: Column) -> Column:
    """A finite amount as an exact one, as its shortest digits say."""
    size = F.abs(amount)
    plain = F.when(size >= LARGE, F.lit(0)).otherwise(amount).cast(PARTS["plain"])
    left = F.when(size < 1, amount.cast("decimal(37,36)") - plain.cast("decimal(37,36)")).otherwise(
        (amount.cast("decimal(30,17)") - plain.cast("decimal(30,17)")).cast(PARTS["fine"])
    )
    parts = {
        "plain": plain,
        "fine": F.when((size < LARGE) & (size >= TINY) & (plain.cast("double") != amount), left),
        "large": F.when((size >= LARGE) & (size < HUGE), amount),
        "beyond": F.when((size >= HUGE) | (size < TINY) & (size > 0), amount),
    }
    return F.when(amount.isNotNull(), F.struct(*[c.cast(PARTS[name]).alias(name) for name, c in parts.items()]))


def sum_units(units: Column, over: WindowSpec | None = None) -> Column:
    """Aggregate: the sum of exact amounts, of a group or over a window."""
    sums = {name: F.sum(units.getField(name)) for name in PARTS}
    return F.struct(*[(s.over(over) if over else s).alias(name) for name, s in sums.items()])


def from_units(units: Column) -> Column:
    """An exact amount as a DOUBLE; NULL for a sum of no amounts."""
    plain, *others = [units.getField(name).cast("double") for name in PARTS]
    fine, large, beyond = [F.coalesce(c, F.lit(0.0)) for c in others]
    return large + beyond + (plain + fine)


def exact_sum(amount: Column) -> Column:
    """Aggregate: exact sum of finite amounts."""
    return sum_units(to_units(amount))
