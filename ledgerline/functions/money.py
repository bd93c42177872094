"""Money conversions, computed in decimal so sums are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.scalars import as_column

# Dollar amounts of single payments; sums widen to decimal(28,2) and running
# sums to decimal(38,2).
DOLLARS = "decimal(18,2)"


def cents_to_dollars(cents: Column | str) -> Column:
    """Cents (an integer) to dollars with two decimal places, exactly.

    NULL stays NULL.  The division happens in decimal, never in floating
    point, so ``1 / 100`` is exactly ``0.01``.
    """
    c = as_column(cents)
    return (c.cast("decimal(38,0)") / F.lit(100)).cast(DOLLARS)


def cents_to_dollars_rounded(cents: Column | str, decimal_places: int = 2) -> Column:
    """Cents to dollars rounded half away from zero to ``decimal_places``.

    With 0 places, 150 cents gives 2 and -150 gives -2.
    """
    if decimal_places < 0 or decimal_places > 2:
        raise ValueError("decimal_places must be between 0 and 2")
    return F.round(cents_to_dollars(cents), decimal_places).cast(f"decimal(18,{decimal_places})")
