"""General helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Label = TypeVar("Label", str, int)


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def first_matching_label(
    conditions: Mapping[Label, Column], default: Label | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default``. Null conditions count as false."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into the given rows, whose values may be columns or literals."""
    structs = [
        F.named_struct(*(F.lit(part) for field in row.items() for part in field))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def fingerprint(columns: Iterable[str]) -> Column:
    """Aggregate the given columns into a checksum string that is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(28, 0)")
    return F.md5(F.concat_ws(" ", F.count("*"), F.sum(row_hash))).alias("fingerprint")
