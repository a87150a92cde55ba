"""Repeatable stratified sampling, train/test splitting and cross-validation folds.

Randomness comes from a hash of the row key (see ``uniform_hash``), so a
sample does not depend on row order, partitioning or retries of lost tasks,
and rows sharing a key always land on the same side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kingside.functions.columns import uniform_hash


def class_fraction(label: str, fractions: float | Mapping) -> Column:
    """The sampling fraction of each row's class; a class given no fraction gets 0."""
    if isinstance(fractions, (int, float)):
        return F.lit(float(fractions))
    lookup = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(lookup[F.col(label)], F.lit(0.0))


def stratified_sample(
    df: DataFrame,
    label: str,
    fractions: float | Mapping = 0.7,
    key: str = "id",
    salt: str = "split",
) -> DataFrame:
    """Rows whose key hashes below their class's fraction: a stratified Bernoulli sample.

    A filter only: no shuffle, and each class keeps about its fraction of rows.
    """
    return df.where(uniform_hash(key, salt) < class_fraction(label, fractions))


def except_distinct(all_rows: DataFrame, train_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``all_rows`` equal to no tuple of ``train_rows`` (set, not bag, difference).

    Catalyst plans this as a distinct over a left anti join; duplicates are
    collapsed map-side before the shuffle.
    """
    return all_rows.select(*columns).subtract(train_rows.select(*columns))


def train_test_split(
    rows: DataFrame,
    label: str,
    tuple_columns: Sequence[str],
    fraction: float | Mapping = 0.7,
    key: str = "id",
    salt: str = "split",
) -> tuple[DataFrame, DataFrame]:
    """(train, test): train keeps sampled rows with repeats; test is the de-duplicated rest.

    No test tuple equals a train tuple, so train plus test can be fewer rows
    than the input.
    """
    train = stratified_sample(rows, label, fraction, key=key, salt=salt)
    test = except_distinct(rows, train, tuple_columns)
    return train, test


def with_folds(df: DataFrame, k: int = 5, key: str = "id", salt: str = "fold", name: str = "fold") -> DataFrame:
    """Add a fold number 0..k-1 from a key hash salted apart from the split."""
    return df.withColumn(name, F.floor(F.lit(k) * uniform_hash(key, salt)).cast("int"))
