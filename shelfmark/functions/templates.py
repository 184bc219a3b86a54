"""Helpers for building expressions from SQL strings.

Functions named `..._sql` take SQL expressions as operands and return SQL. They may repeat an
operand, so operands must be cheap to evaluate: a column or a name bound with `let`.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`.

    Spark does not eliminate common subexpressions across CASE branches, so an inlined JSON parse
    would be re-evaluated at every use.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(
    values: str, length: str, combine: str = "{own} + {earlier}"
) -> str:
    """Compute a prefix scan (running totals by default) over an array of `length` values. Each step
    doubles the range a total covers, avoiding the quadratic cost of appending one at a time.
    """
    combined = combine.format(
        own="own", earlier="get(totals, place - shiftleft(1, step))"
    )
    scan_step = f"transform(totals, (own, place) -> coalesce({combined}, own))"
    return f"aggregate(sequence(0, int(log2({length} + 1))), {values}, (totals, step) -> {scan_step})"


def apply_sql_template(column: Column | str, template: Callable[[str], str]) -> Column:
    """Apply a SQL template to any column, evaluating the column once."""
    body = template("operand")
    # Binding copies the result, so inline a plain column name unless the template could shadow it.
    is_identifier = isinstance(column, str) and column.isidentifier()
    if is_identifier and column.lower() not in re.findall(r"\w+", body):
        return expr(template(f"`{column}`"))
    return call_function("transform", array(column), expr(f"operand -> {body}"))[0]


def string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
