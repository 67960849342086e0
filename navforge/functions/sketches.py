"""Mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from navforge.functions.columns import ColumnOrName, as_column

# A sketch of 2^14 registers has a standard error of 0.8 percent and takes about 16 KB at most.
HLL_LG_CONFIG_K = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing first to support all types and empty strings."""
    return F.hll_sketch_agg(
        F.when(as_column(value).isNotNull(), F.xxhash64(value)), HLL_LG_CONFIG_K
    )
