"""Array-expression helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` with ``v`` the value of ``value``, evaluated once per row.

    An expression used inside a lambda of a higher-order function is
    evaluated again for every element, and Spark's optimiser may inline a
    column's defining expression at each use.  Passing the value through a
    one-element ``transform`` binds it to a lambda variable, so an upstream
    array expression is computed once per row.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def numpy_lists(lists: pa.Array) -> Iterator[np.ndarray | None]:
    """Each list of an Arrow array as a NumPy array; None for null."""
    return (v.values.to_numpy(zero_copy_only=False) if v.is_valid else None for v in lists)


def arrow_lists(values: Iterable[np.ndarray | None], number: type) -> pa.ListArray:
    """An Arrow array with a list of ``number`` for each NumPy array, null for None.

    Long lists go to Spark as they are; by way of pandas, each number would become a Python object first.
    """
    own = list(values)
    ends = np.cumsum([0, *(0 if v is None else len(v) for v in own)])
    flat = np.concatenate([np.zeros(0, number), *(np.asarray(v, number) for v in own if v is not None)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat), mask=pa.array([v is None for v in own], pa.bool_()))
