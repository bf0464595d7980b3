"""Column expressions shared by the operators: nanosecond time arithmetic,
value normalisation, name patterns and vector arithmetic."""

from chronoframe.functions.time import (
    NS_PER_DAY,
    NS_PER_HOUR,
    NS_PER_SECOND,
    NS_PER_US,
    bucket_centre,
    bucket_of,
    bucket_start,
    floor_div,
    hours_between,
    ns_to_date,
    ns_to_timestamp,
    parse_step,
    time_range,
    timestamp_to_ns,
    to_ns,
)
from chronoframe.functions.values import (
    all_like,
    concat_strict,
    elements_nan_to_null,
    elementwise_ratio,
    lerp,
    lerp_arrays,
    like_any,
    nan_to_null,
)

__all__ = [
    "NS_PER_DAY",
    "NS_PER_HOUR",
    "NS_PER_SECOND",
    "NS_PER_US",
    "all_like",
    "bucket_centre",
    "bucket_of",
    "bucket_start",
    "concat_strict",
    "elements_nan_to_null",
    "elementwise_ratio",
    "floor_div",
    "hours_between",
    "lerp",
    "lerp_arrays",
    "like_any",
    "nan_to_null",
    "ns_to_date",
    "ns_to_timestamp",
    "parse_step",
    "time_range",
    "timestamp_to_ns",
    "to_ns",
]
