"""Array column functions that turn id lists into fixed-shape tensors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated_length(ids, length: int) -> Column:
    return F.least(F.size(_col(ids)), F.lit(length))


def pad_right(ids, length: int, value: int = 0) -> Column:
    """The first ``length`` ids followed by ``value`` up to ``length`` elements."""
    ids = _col(ids)
    head = F.slice(ids, 1, length)
    fill = F.array_repeat(F.lit(value), F.lit(length) - F.size(head))
    return F.concat(head, fill)


def real_mask(ids, length: int) -> Column:
    """1 on the first min(k, length) positions, 0 on padding."""
    n = truncated_length(ids, length)
    return F.concat(
        F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), F.lit(length) - n)
    )


def last_step_mask(n_tokens, length: int) -> Column:
    """1 only at step n_tokens - 1; all zeros when n_tokens is 0."""
    n = _col(n_tokens)
    return F.transform(
        F.sequence(F.lit(0), F.lit(length - 1)), lambda t: F.when(t == n - 1, 1).otherwise(0)
    )


def one_hot_at_last_step(label_id, n_tokens, n_classes: int, length: int) -> Column:
    """C lists of T integers: 1 at [label_id][n_tokens - 1], 0 elsewhere."""
    label = _col(label_id)
    n = _col(n_tokens)
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_classes - 1)),
        lambda c: F.transform(
            F.sequence(F.lit(0), F.lit(length - 1)),
            lambda t: F.when((c == label) & (t == n - 1), 1).otherwise(0),
        ),
    )


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def all_finite(arr) -> Column:
    return F.forall(_col(arr), is_finite)


def argmax_lowest(arr) -> Column:
    """0-based index of the largest element, ties to the lowest index."""
    arr = _col(arr)
    return F.array_position(arr, F.array_max(arr)).cast("int") - 1
