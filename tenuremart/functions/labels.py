"""Expressions for labelling rows and ranking labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule. Null conditions are treated as false."""
    matches = [F.when(condition, F.lit(label)) for label, condition in rules.items()]
    return F.coalesce(*matches, F.lit(otherwise).cast("string"))


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all matching rules."""
    matches = [F.when(condition, F.lit(label)) for label, condition in rules.items()]
    return F.array_compact(F.array(*matches))


def label_rank(label_col: str, order: Sequence[str]) -> Column:
    """Return the 1-based position of the column's value in `order`, or 0 if it is not listed."""
    return F.array_position(F.lit(list(order)), F.col(label_col))
