"""Business-defined bands for bucketing volume, revenue and discount rate."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Bands:
    """Contiguous ranges with inclusive upper edges.

    ``upper_edges`` maps labels to edges in ascending order. The first band excludes ``floor``
    unless its upper edge equals ``floor``, in which case it contains only that value. Nulls and
    out-of-range values get the ``fallback`` label.
    """

    floor: float
    upper_edges: dict[str, float]
    fallback: str

    def label(self, value: ColumnOrName, strict: bool = False) -> Column:
        """Return the value's band label. If ``strict``, return null instead of the fallback."""
        value = as_column(value)
        includes_floor = self.floor in self.upper_edges.values()
        band = F.when(
            value < self.floor if includes_floor else value <= self.floor, None
        )
        for label, edge in self.upper_edges.items():
            band = band.when(value <= edge, label)
        return band if strict else F.coalesce(band, F.lit(self.fallback))


# Labels and edges match the business reports (M = million). For volume and revenue, the fallback
# is the top band, so that band also includes sales returns and missing values.
VOLUME_BANDS = Bands(
    floor=1,
    upper_edges={"(1-1.5]": 1.5, "(1.5-2.5]": 2.5, "(2.5-9.5]": 9.5, ">9.5": math.inf},
    fallback=">9.5",
)
REVENUE_BANDS = Bands(
    floor=0,
    upper_edges={
        "0": 0,
        "(0-2.6M]": 2_600_000,
        "(2.6M-3.5M]": 3_500_000,
        "(3.5M-34M]": 34_000_000,
        ">34M": math.inf,
    },
    fallback=">34M",
)
DISCOUNT_BANDS = Bands(
    floor=0,
    upper_edges={
        "0%": 0,
        "(0%-20%]": 0.2,
        "(20%-40%]": 0.4,
        "(40%-60%]": 0.6,
        "(60%-80%]": 0.8,
        "(80%-100%]": 1,
    },
    fallback="No_Aplica",
)


def volume_band(vol: ColumnOrName = "vol", strict: bool = False) -> Column:
    """Return the volume band. Volumes of 1 or less and nulls map to ``>9.5`` unless ``strict``."""
    return VOLUME_BANDS.label(vol, strict)


def revenue_band(net_rev: ColumnOrName = "net_rev", strict: bool = False) -> Column:
    """Return the revenue band. Negative revenue and nulls map to ``>34M`` unless ``strict``."""
    return REVENUE_BANDS.label(net_rev, strict)


def discount_band(rate: ColumnOrName) -> Column:
    """Return the discount rate band, or ``No_Aplica`` for nulls and rates outside [0, 1]."""
    return DISCOUNT_BANDS.label(rate)
