"""Column expressions shared by the operators. All propagate nulls unless documented otherwise."""

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    covar_pop,
    date_from_unix_date,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    split,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    unix_seconds,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array of doubles, passed to Spark as a single literal rather than one per element."""
    return split(lit(" ".join(repr(float(value)) for value in values)), " ").cast(
        "array<double>"
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are no conditions."""
    return reduce(operator.and_, conditions, lit(True))


def add_up(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms, lit(0))


def all_not_null(*values: ColumnOrName) -> Column:
    """Check that no value is null."""
    return all_of(column(value).isNotNull() for value in values)


def all_finite_positive(*values: ColumnOrName) -> Column:
    """Check that every value is finite and positive. Spark orders NaN above infinity, so NaN also fails."""
    return all_of((column(value) > 0) & (column(value) < math.inf) for value in values)


def clip(value: ColumnOrName, lower: Column | float, upper: Column | float) -> Column:
    """Clip a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = column(value)
    return when(value.isNotNull(), least(greatest(value, lit(lower)), lit(upper)))


def flag(*conditions: Column) -> Column:
    """Return 1 if all conditions are true, null if any is null, and 0 otherwise."""
    return reduce(operator.mul, (condition.cast("int") for condition in conditions))


def band(
    value: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence | None = None,
    closed: str = "left",
) -> Column:
    """Assign a number to a labelled bin. The outer bins are unbounded; labels default to 0, 1, 2, ...

    A value on an edge falls in the upper bin with ``closed="left"`` and the lower bin with ``closed="right"``.
    """
    labels = list(range(len(edges) + 1) if labels is None else labels)
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} cuts need {len(edges) + 1} labels, not {len(labels)}"
        )
    is_below = {"left": operator.lt, "right": operator.le}[closed]
    value = column(value)
    cases = when(value.isNull(), None)
    for edge, label in zip(edges, labels):
        cases = cases.when(is_below(value, edge), label)
    return cases.otherwise(labels[-1])


def bin_number(value_col: str, edges_col: str, n_edges: int) -> Column:
    """Return the 1-based, left-closed bin index from an array column of edges. Without edges there is one bin."""
    edge_terms = "".join(
        f" + if(`{edges_col}`[{index}] <= `{value_col}`, 1, 0)"
        for index in range(n_edges)
    )
    return expr(f"if(`{value_col}` is null, null, 1{edge_terms})")


def map_levels(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a categorical level in a fixed mapping. Unmapped levels return null."""
    if not mapping:
        return lit(None)
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), column(value)
    )


def explode_alternatives(alternatives: Iterable[Mapping[str, object]]) -> Column:
    """Explode into one row per alternative, each a mapping from new column names to columns or constants."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in fields.items()))
        for fields in alternatives
    ]
    return inline(array(*structs))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return the weighted mean, or null if the weights sum to zero."""
    return try_divide(F.sum(column(value) * column(weight)), F.sum(weight))


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation, or null if either column is constant.

    The built-in ``corr`` fails on constant input under ANSI mode.
    """
    both_vary = (F.max(left) > F.min(left)) & (F.max(right) > F.min(right))
    return when(
        both_vary,
        try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right)),
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
