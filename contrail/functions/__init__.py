"""Column-level helpers built only from Spark's built-in expressions (JVM side, codegen friendly)."""

from contrail.functions.geometry import bounding_box, point_in_ring, usable_ring
from contrail.functions.ordering import total_order
from contrail.functions.time import epoch_to_timestamp, hour_of, tumbling

__all__ = [
    "bounding_box",
    "epoch_to_timestamp",
    "hour_of",
    "point_in_ring",
    "total_order",
    "tumbling",
    "usable_ring",
]
