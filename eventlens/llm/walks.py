"""Column expressions that go through long arrays in order, in time proportional to their length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def in_blocks(items: Column, size: int = BLOCK) -> Column:
    """An array in consecutive arrays of at most ``size`` elements; an empty one gives one empty block."""
    def cut(whole: Column) -> Column:
        last = F.floor(F.greatest(F.size(whole) - 1, F.lit(0)) / size).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(whole, i * size + 1, F.lit(size)))

    # Inside the outer transform the array is a value; as an expression it would be computed for every block.
    return F.flatten(F.transform(F.array(items), cut))


def collect_in_order(items: Column, step: Callable[[Column, Column], Column], found_type: str) -> Column:
    """Fold an array with a running position ``at`` (from 0), and return all that was ``found``.

    ``step(done, item)`` returns a struct of ``at`` and ``found``. Appending copies an array, so
    findings are gathered block by block and joined at the end.
    """
    nothing = F.array().cast(found_type)

    def walk(done: Column, block: Column) -> Column:
        start = F.struct(done["at"].alias("at"), nothing.alias("found"))
        return F.aggregate(block, start, step, lambda inner: F.struct(
            inner["at"].alias("at"), F.array_append(done["found"], inner["found"]).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{found_type}>").alias("found"))
    return F.aggregate(in_blocks(items), start, walk, lambda done: F.flatten(done["found"]))
