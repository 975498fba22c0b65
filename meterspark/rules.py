"""Domain rules for data cleaning: excluded periods, outlier factors and site groups."""

from __future__ import annotations

from dataclasses import dataclass

ELECTRICITY, CHILLED_WATER, STEAM, HOT_WATER = METER_TYPES = (0, 1, 2, 3)


@dataclass(frozen=True)
class ExcludedPeriod:
    """An inclusive range of months in which readings are known to be invalid.

    A reading is excluded only if it matches all of the site, building and meter filters that are set.
    """

    first_month: int
    last_month: int
    site_id: int | None = None
    building_ids: tuple[int, ...] = ()
    meter: int | None = None


@dataclass(frozen=True)
class OutlierFactors:
    """IQR multipliers that set the outlier bounds above and below the monthly median."""

    meter: int
    above: float
    below: float


@dataclass(frozen=True)
class SiteGroup:
    """Peer sites that share weather and an hour offset. Borrowers are never used as imputation sources."""

    donors: tuple[int, ...]
    hour_offset: int
    borrowers: tuple[int, ...] = ()


# Periods in which meter readings did not reflect actual building consumption.
EXCLUDED_PERIODS = (
    ExcludedPeriod(1, 5, site_id=0, meter=ELECTRICITY),
    ExcludedPeriod(1, 9, building_ids=(799, 802, 803)),
    ExcludedPeriod(6, 8, building_ids=(1232,), meter=CHILLED_WATER),
)

# Maximum allowed deviation from the monthly median per meter type, in IQRs.
OUTLIER_FACTORS = (
    OutlierFactors(ELECTRICITY, above=1.7, below=0.6),
    OutlierFactors(CHILLED_WATER, above=2.5, below=0.8),
    OutlierFactors(STEAM, above=3.0, below=1.0),
    OutlierFactors(HOT_WATER, above=1.5, below=1.0),
)

# Default peer groups and hour offsets of sites 0-15, for datasets without a sites table.
SITE_GROUPS = (
    SiteGroup(donors=(3, 6, 7, 11, 14, 15), hour_offset=0, borrowers=(0, 8)),
    SiteGroup(donors=(1, 5, 12), hour_offset=3),
    SiteGroup(donors=(2, 4, 10), hour_offset=-3),
    SiteGroup(donors=(9, 13), hour_offset=-2),
)


@dataclass(frozen=True)
class CleaningRules:
    """Rules for filtering and aggregating readings.

    Attributes:
        excluded_periods: Periods whose readings are dropped.
        outlier_factors: IQR multipliers per meter type. Unlisted types have no outlier bounds.
        exempt_meters: Meter types exempt from outlier removal even if they have factors.
        truncate_bounds: Whether to truncate outlier bounds to integers, toward zero.
        active_above: A meter is active when its reading is strictly greater than this threshold.
        airco_ratio: Summer-to-winter electricity ratio above which air conditioning is assumed.
    """

    excluded_periods: tuple[ExcludedPeriod, ...] = EXCLUDED_PERIODS
    outlier_factors: tuple[OutlierFactors, ...] = OUTLIER_FACTORS
    exempt_meters: tuple[int, ...] = (HOT_WATER,)
    truncate_bounds: bool = True
    active_above: float = 1.0
    airco_ratio: float = 1.5

    @property
    def named_sites(self) -> list[int]:
        """Sorted IDs of the sites that have a site-specific excluded period."""
        return sorted({period.site_id for period in self.excluded_periods} - {None})


DEFAULT_RULES = CleaningRules()
