"""Small Column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    Keeps expression trees linear where a value is used many times (polynomials, bit mixing); without it
    every use would repeat the whole sub-expression in the plan and in generated code.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
