"""Column expressions and scalable global-ordering helpers."""

from haulage.functions.columns import (
    as_of_literal,
    dict_lookup,
    duration_text,
    epoch_micros,
    floor_div,
    folded_text,
    micros_between,
    month_key,
    ratio_2dp,
    round_2dp,
    struct_lookup,
)

__all__ = [
    "as_of_literal",
    "dict_lookup",
    "duration_text",
    "epoch_micros",
    "floor_div",
    "folded_text",
    "micros_between",
    "month_key",
    "ratio_2dp",
    "round_2dp",
    "struct_lookup",
]
