"""Column expressions shared by the operators."""

from kingside.functions.columns import (
    composite_label,
    epoch_millis,
    lenient_int,
    split_literal,
    token_at,
    uniform_hash,
)

__all__ = ["composite_label", "epoch_millis", "lenient_int", "split_literal", "token_at", "uniform_hash"]
