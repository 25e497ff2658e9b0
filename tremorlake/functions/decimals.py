"""Sums, means and rounding with decimal semantics for measurements stored as doubles.

A floating-point sum depends on the order of its terms, so a mean on a rounding boundary, such as
2.385, would be rounded up on one cluster and down on another. The results here are exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rint, try_divide, when

from tremorlake.functions.columns import ColumnOrName, as_column

_TOTAL_TYPE = "decimal(29, 12)"
_COUNT_TYPE = "decimal(15, 0)"


def exact_sum(col_name: str) -> Column:
    """Aggregate a double column into its decimal sum, or null if it has no values.

    Summing a decimal type allocates a BigDecimal per row. Instead, each value is scaled by 1e9 to
    an integer, whose low 20 bits and high bits are summed separately so that 64-bit sums can take
    trillions of rows without overflow. Anything the scaled integer can't represent (finer digits,
    or a value of a million or more) is summed as a double and added at the end.
    """
    value = f"`{col_name}`"
    scaled = f"bigint(if(abs({value}) < 1e6, rint({value} * 1e9), 0))"
    high_sum = f"cast(sum(shiftright({scaled}, 20)) AS decimal(19, 0))"
    low_sum = f"sum({scaled} & {2**20 - 1})"
    remainder = f"try_cast(sum({value} - {scaled} / 1e9) AS {_TOTAL_TYPE})"
    fixed_sum = (
        f"try_cast(({high_sum} * {2**20} + {low_sum}) * 0.000000001BD AS {_TOTAL_TYPE})"
    )
    return expr(f"{fixed_sum} + {remainder}")


def rounded_ratio(total: ColumnOrName, count: ColumnOrName, digits: int) -> Column:
    """Round `total / count` to `digits` decimals, half away from zero; null if `count` is 0."""
    ratio = try_divide(
        as_column(total).try_cast(_TOTAL_TYPE), as_column(count).cast(_COUNT_TYPE)
    )
    return F.round(ratio, digits).cast("double")


def rounded_mean(col_name: str, digits: int) -> Column:
    """Aggregate a column's non-null values into their exact mean, rounded to `digits` decimals."""
    return rounded_ratio(exact_sum(col_name), F.count(col_name), digits)


def floor_tenths(value: ColumnOrName) -> Column:
    """Return the floor of ten times the decimal value: 2.3 and 2.39 give 23, -0.01 gives -1."""
    value = as_column(value)
    nearest = rint(value * 10)
    return when(nearest / 10 > value, nearest - 1).otherwise(nearest).try_cast("int")
