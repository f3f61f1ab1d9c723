"""JSON text: whether all of it is valid, and whether two texts say the same."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_whole(text: Column | str) -> Column:
    """The text as a variant, or NULL unless all of it is one JSON value.

    Spark's parser stops after the first value. Text that goes on behind it
    can't be both the element of an array and the value of a field.
    """
    t = F.col(text) if isinstance(text, str) else text
    element = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    return F.when(element.isNotNull() & field.isNotNull(), F.try_parse_json(t))


def canonical_json():
    """Return a function from JSON text to a text that equal values share. Built
    inside a function so that a UDF closure carries it to the workers by value."""
    import json
    from decimal import Decimal

    def number(text):
        sign, digits, exponent = Decimal(text).as_tuple()
        digits = "".join(map(str, digits)).lstrip("0")
        short = digits.rstrip("0")
        return ("-" * sign + f"{short}e{exponent + len(digits) - len(short)}",) if short else ("0",)

    def constant(name):
        raise ValueError(f"{name} is not JSON")

    def told(v):
        if isinstance(v, dict):
            return "{" + ",".join(f"{json.dumps(k)}:{told(v[k])}" for k in sorted(v)) + "}"
        if isinstance(v, list):
            return "[" + ",".join(map(told, v)) + "]"
        return v[0] if isinstance(v, tuple) else json.dumps(v)

    def canonical(text):
        """Names sorted, numbers by value, no white space; text that isn't JSON
        as it is, behind a mark that no JSON begins with."""
        if text is None:
            return None
        try:
            return told(json.loads(text, parse_int=number, parse_float=number, parse_constant=constant))
        except (ValueError, ArithmeticError, RecursionError):
            return "!" + text

    return canonical


def same_json(a: Column | str, b: Column | str) -> Column:
    """Whether two texts are the same JSON value: key order, white space and the
    spelling of numbers don't count, list order does. Text that isn't JSON equals
    only itself, and NULL only NULL."""
    canonical = canonical_json()

    @F.pandas_udf("boolean")
    def same(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([x == y or canonical(x) == canonical(y) for x, y in zip(left, right)], dtype=bool)

    return same.asNondeterministic()(*(F.col(c) if isinstance(c, str) else c for c in (a, b)))
