"""Efficiency ratios of the channel report.

A ratio needs a strictly positive denominator; otherwise it is null. A zero
numerator gives 0.0. The guard also keeps ANSI mode from raising on zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cost_per_order(cost: Column | str = "cost", ihc: Column | str = "ihc") -> Column:
    """CPO = cost / ihc when ihc > 0, else null."""
    return F.when(_col(ihc) > 0, _col(cost).cast("double") / _col(ihc).cast("double"))


def return_on_ad_spend(
    ihc_revenue: Column | str = "ihc_revenue", cost: Column | str = "cost"
) -> Column:
    """ROAS = ihc_revenue / cost when cost > 0, else null."""
    return F.when(_col(cost) > 0, _col(ihc_revenue).cast("double") / _col(cost).cast("double"))
