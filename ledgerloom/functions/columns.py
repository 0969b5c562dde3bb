"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    raise_error,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert to a Column, treating a string as a column name like Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column by its keyword, in order: `df.select(*alias_columns(total=a + b, id="tx_id"))`."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def camel_case_keys(columns: Mapping[str, ColumnOrName]) -> dict[str, ColumnOrName]:
    """Convert the keys to the lake's camelCase convention: `asset_id` becomes `assetId`."""
    return {
        re.sub("_(.)", lambda match: match[1].upper(), name): value
        for name, value in columns.items()
    }


def record(**fields: ColumnOrName) -> Column:
    """Build a struct using the keywords as field names."""
    return struct(*alias_columns(**fields))


def map_values_by_lookup(value: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Map a value to its literal or column in `mapping`; unmapped values become null."""
    value = as_column(value)
    (key, result), *remaining = mapping.items()
    case_expr = when(value == key, result)
    for key, result in remaining:
        case_expr = case_expr.when(value == key, result)
    return case_expr


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once however often `func` references it."""
    return get(transform(array(value), func), 0)


def collect_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def regex_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike `dropna`, this filter is pushed down to the scan."""
    return reduce(operator.and_, map(isnotnull, names))


def array_size_or_zero(values: ColumnOrName) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce(array_size(values), lit(0))


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def coalesce_empty_array(values: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return coalesce(values, array())


def or_empty_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def array_join_or_empty(values: ColumnOrName, separator: str = ",") -> Column:
    """Join an array of strings, returning an empty string for a null array."""
    return or_empty_text(array_join(values, separator))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    text = as_column(text)
    return when(text != "", text)


def failure(description: str, value: ColumnOrName) -> Column:
    """Build an expression that raises an error reporting the invalid value."""
    return raise_error(
        concat(lit(f"invalid {description}: "), as_column(value).cast("string"))
    )


def require_parsed(parsed: Column, source: ColumnOrName, description: str) -> Column:
    """Return `parsed`, raising an error if a non-null `source` was parsed to null."""
    return coalesce(parsed, when(isnotnull(source), failure(description, source)))
