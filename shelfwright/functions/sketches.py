"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# HyperLogLog sketches of 2^14 registers have a standard error of 0.8 percent.
SKETCH_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a fixed-size HLL sketch for `hll_sketch_estimate` and `hll_union_agg`."""
    return F.hll_sketch_agg(F.when(F.isnotnull(value), F.xxhash64(value)), SKETCH_BITS)
