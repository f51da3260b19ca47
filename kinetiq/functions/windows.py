"""Column expressions over the 561 feature columns of a window table.

All checks are plain arithmetic and comparisons over the columns, so they stay
inside generated code and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinetiq.functions.feature_names import feature_names

TRAIN_KEY = "activity"
SCORE_KEY = "measure"

# Row statuses in the order they are checked; the first that applies wins.
STATUS_NULL_KEY = "null_key"
STATUS_EMPTY_KEY = "empty_key"
STATUS_NULL_FEATURE = "null_feature"
STATUS_NAN_FEATURE = "nan_feature"
STATUS_INFINITE_FEATURE = "infinite_feature"
STATUS_VALID = "valid"


def _names(names: Sequence[str] | None) -> list[str]:
    return list(feature_names() if names is None else names)


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


# Wide expressions are built as SQL text and parsed once in the JVM: one call
# instead of thousands of Column round trips from Python.


def features_array_sql(names: Sequence[str] | None = None) -> str:
    return "array(" + ", ".join(f"CAST({quoted(n)} AS DOUBLE)" for n in _names(names)) + ")"


def features_array(names: Sequence[str] | None = None) -> Column:
    """The feature columns as one ``array<double>`` in column order; nulls stay in place."""
    return F.expr(features_array_sql(names))


_FINITE_SQL = (
    "coalesce(forall({a}, x -> x IS NOT NULL) AND array_max({a}) < double('inf') "
    "AND array_min({a}) > double('-inf'), false)"
)


def array_all_finite(features: Column | str) -> Column:
    """True when every element of the feature array is non-null and finite.

    ``array_max`` is NaN when any element is NaN (NaN sorts above every
    number) and +inf when one is +inf; ``array_min`` is -inf when one is -inf.
    """
    arr = features if isinstance(features, str) else None
    if arr is None:
        return F.coalesce(
            F.forall(features, lambda x: x.isNotNull())
            & (F.array_max(features) < F.lit(float("inf")))
            & (F.array_min(features) > F.lit(float("-inf"))),
            F.lit(False),
        )
    return F.expr(_FINITE_SQL.format(a=quoted(arr)))


def all_finite(names: Sequence[str] | None = None) -> Column:
    """True when every named feature column is non-null and finite."""
    return F.expr(_FINITE_SQL.format(a=features_array_sql(names)))


def key_present(key: str) -> Column:
    """True when the key is neither null nor the empty string (spaces count as a key)."""
    return F.col(key).isNotNull() & (F.col(key) != F.lit(""))


def is_valid(key: str, names: Sequence[str] | None = None) -> Column:
    """A window is usable when its key is present and all features are finite."""
    return F.coalesce(key_present(key) & all_finite(names), F.lit(False))


def is_valid_array(key: str, features: str) -> Column:
    """Like :func:`is_valid`, for a frame that already holds the feature array column."""
    return F.coalesce(key_present(key) & array_all_finite(features), F.lit(False))


def status_of_array(key: str, features: str) -> Column:
    """The first status that applies, given the key column and the feature array column:
    null_key, empty_key, null_feature, nan_feature, infinite_feature, else valid."""
    k, a = quoted(key), quoted(features)
    return F.expr(
        f"CASE WHEN {k} IS NULL THEN '{STATUS_NULL_KEY}' "
        f"WHEN {k} = '' THEN '{STATUS_EMPTY_KEY}' "
        f"WHEN NOT forall({a}, x -> x IS NOT NULL) THEN '{STATUS_NULL_FEATURE}' "
        f"WHEN isnan(array_max({a})) THEN '{STATUS_NAN_FEATURE}' "
        f"WHEN array_max({a}) = double('inf') OR array_min({a}) = double('-inf') "
        f"THEN '{STATUS_INFINITE_FEATURE}' "
        f"ELSE '{STATUS_VALID}' END"
    )
