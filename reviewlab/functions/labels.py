"""Class labels derived from the star rating.

Spark ML wants labels 0, 1, 2, ... so the cluster labels are doubles from 0;
the notebook's signed sentiment (-1, 0, +1) is kept as an integer and moved
up by one only when a model is trained.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID_RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(overall: Column | str = "overall") -> Column:
    """True for exactly 1, 2, 3, 4 or 5 stars; 0, 3.5, 6 and null are invalid."""
    return _col(overall).isin(*VALID_RATINGS)


def three_class_label(overall: Column | str = "overall") -> Column:
    """2.0 for 4 stars or more, 1.0 for 3, 0.0 below 3, null otherwise (null and 3.5)."""
    o = _col(overall)
    return (
        F.when(o >= 4, F.lit(2.0))
        .when(o == 3, F.lit(1.0))
        .when(o < 3, F.lit(0.0))
        .cast("double")
    )


def binary_label(overall: Column | str = "overall") -> Column:
    """1.0 for 4 stars or more, 0.0 for 3 or fewer (neutral merges into negative), null otherwise."""
    o = _col(overall)
    return F.when(o >= 4, F.lit(1.0)).when(o <= 3, F.lit(0.0)).cast("double")


def signed_sentiment(overall: Column | str = "overall") -> Column:
    """0 for 3 stars, -1 for 0 <= stars < 3, +1 for any other non-null rating, null for null."""
    o = _col(overall)
    return (
        F.when(o.isNull(), F.lit(None))
        .when(o == 3, F.lit(0))
        .when((o >= 0) & (o < 3), F.lit(-1))
        .otherwise(F.lit(1))
        .cast("int")
    )


def class_label(num_classes: int, overall: Column | str = "overall") -> Column:
    """The cluster label for a two- or three-class run."""
    if num_classes == 3:
        return three_class_label(overall)
    if num_classes == 2:
        return binary_label(overall)
    raise ValueError(f"num_classes must be 2 or 3, got {num_classes}")
