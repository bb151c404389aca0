"""Predicates shared by the operators."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from pastward.spec import END, START


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def first_match(cases: Iterable[tuple[Column, str]]) -> Column:
    """Returns the label of the first true condition, or null if none matches."""
    return reduce(
        lambda acc, case: acc.when(*case),
        cases,
        when(lit(False), lit(None).cast("string")),
    )


def valid_at(ts: Column, start: str = START, end: str = END) -> Column:
    """Checks whether `ts` is in the half-open interval [start, end). A null end is unbounded."""
    return (col(start) <= ts) & (col(end).isNull() | (col(end) > ts))


def is_nonempty_interval(start: str = START, end: str = END) -> Column:
    """Checks whether the interval is open-ended or has a positive duration."""
    return col(end).isNull() | (col(end) > col(start))
