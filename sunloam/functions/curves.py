"""Z-order space-filling curve, used as a sort key to cluster spatially close rows."""

from pyspark.sql import Column
from pyspark.sql.functions import get, shiftright

from sunloam.functions.columns import array_literal
from sunloam.functions.stats import clamp

# Each axis is quantized into 2^20 bins spanning plus or minus this many degrees.
_COORDINATE_RANGE_DEGREES = 512
_HALF_WIDTH_BITS = 10


def z_order(lat: Column, lon: Column) -> Column:
    """Compute a point's Z-order (Morton) code by interleaving the bits of its coordinates."""
    return 2 * _spread_bits(lat) + _spread_bits(lon)


def _spread_bits(degrees: Column) -> Column:
    """Quantize a coordinate and insert a zero before each bit of its bin index."""
    lookup_size = 1 << _HALF_WIDTH_BITS
    num_bins = 1 << 2 * _HALF_WIDTH_BITS
    scaled = (degrees + _COORDINATE_RANGE_DEGREES) * (
        num_bins / (2 * _COORDINATE_RANGE_DEGREES)
    )
    bin_index = clamp(scaled, 0.0, num_bins - 1.0).cast("int")
    lookup = array_literal(
        [int(f"{bits:b}", 4) for bits in range(lookup_size)], "bigint"
    )
    high_bits = shiftright(bin_index, _HALF_WIDTH_BITS)
    low_bits = bin_index.bitwiseAND(lookup_size - 1)
    return get(lookup, high_bits) * num_bins + get(lookup, low_bits)
