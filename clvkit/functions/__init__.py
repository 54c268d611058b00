"""Column expressions used by the operators; all run inside Spark's codegen."""

from clvkit.functions.parsing import (
    invoice_time,
    is_cancelled,
    normalise_customer_id,
    plain_decimal,
)
from clvkit.functions.numeric import (
    elapsed_days,
    exact_mean,
    exact_sum,
    is_finite,
    money,
    nan_to_null,
    round_half_even,
)

__all__ = [
    "elapsed_days",
    "exact_mean",
    "exact_sum",
    "invoice_time",
    "is_cancelled",
    "is_finite",
    "money",
    "nan_to_null",
    "normalise_customer_id",
    "plain_decimal",
    "round_half_even",
]
