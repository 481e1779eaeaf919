"""Array expressions over nested documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching(array: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """The first element of ``array``, in list order, for which ``predicate`` holds.

    Null when no element matches, the array is empty, or it is null; a miss
    never fails the row.
    """
    arr = F.col(array) if isinstance(array, str) else array
    return F.get(F.filter(arr, predicate), 0)
