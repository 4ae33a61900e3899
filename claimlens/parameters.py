"""Default thresholds and business assumptions. Operators take them as arguments, so each can be overridden."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# Lag in years between a file's plan year and the claims experience it reports.
EXPERIENCE_LAG_YEARS = 2

# Relative tolerance when reconciling the sum of denial reasons against reported denials.
RECONCILE_TOLERANCE = 0.02


@dataclass(frozen=True)
class RateFloors:
    """Minimum denominators for a rate to be stable enough to publish."""

    claims: float = 100
    appeals: float = 10


RATE_FLOORS = RateFloors()

# Minimum claims received for an issuer to be benchmarked, and to qualify as an appeal target.
BENCHMARK_MIN_CLAIMS = 10_000
TARGET_MIN_CLAIMS = 50_000

# Allowed range for the dashboard's minimum claims filter.
MIN_CLAIMS_RANGE = (10_000, 2_000_000)


@dataclass(frozen=True)
class CareSetting:
    """Parameters for converting a Medicare unit price to a commercial claim value in one care setting."""

    name: str
    unit: str
    units_per_claim: float
    commercial_multiplier: float
    claim_mix_share: float
    priced_from: str
    uplift: float = 1.0


# The outpatient payment file covers major procedures only. Routine outpatient work (laboratory, imaging, therapy)
# has no file of its own and is priced from professional services with a facility uplift.
CARE_SETTINGS = (
    CareSetting("inpatient", "discharge", 1.0, 2.10, 0.020, priced_from="inpatient"),
    CareSetting(
        "outpatient_procedural",
        "C-APC service",
        1.4,
        2.60,
        0.015,
        priced_from="outpatient_procedural",
    ),
    CareSetting(
        "outpatient_ancillary",
        "HCPCS line",
        3.0,
        2.60,
        0.300,
        priced_from="professional",
        uplift=1.9,
    ),
    CareSetting(
        "professional", "service line", 2.3, 1.40, 0.665, priced_from="professional"
    ),
)

# Lower and upper bounds of the claim value, as multiples of the blended value.
CLAIM_VALUE_BOUNDS = (0.75, 1.30)


@dataclass(frozen=True)
class Assumption:
    """A valuation input that the filings don't report, with its plausible range."""

    name: str
    base: float
    low: float
    high: float
    source: str


Assumptions = tuple[Assumption, ...]

CLAIM_VALUE = Assumption(
    "avg_allowed_amount_per_claim",
    1336.32,
    1002.0,
    1737.0,
    "Standing value, used when none has been derived",
)

DERIVED_FROM_PAYMENTS = "Blended from the payment files"

ASSUMPTIONS: Assumptions = (
    CLAIM_VALUE,
    Assumption(
        "appeal_cost_per_hour",
        62.0,
        45.0,
        90.0,
        "Staff cost of one hour spent on an appeal",
    ),
    Assumption(
        "collection_rate_on_overturn",
        0.94,
        0.85,
        0.99,
        "Part of a won appeal that ends up as cash",
    ),
    Assumption(
        "resubmission_success_rate",
        0.55,
        0.40,
        0.70,
        "Part of resubmitted claims that get paid",
    ),
    Assumption(
        "rework_touch_cost",
        25.0,
        12.0,
        45.0,
        "Staff cost of correcting and resubmitting one claim",
    ),
    Assumption(
        "denial_value_at_risk_share",
        0.25,
        0.15,
        0.40,
        "Part of a claim's value that a denial puts at stake",
    ),
)

# Annual claim volume of the mid-sized health system modeled in the published reports.
STANDARD_ANNUAL_CLAIMS = 184_000

# Allowed range for the annual claim volume in a what-if request.
ANNUAL_CLAIMS_RANGE = (10_000, 5_000_000)

# Industry benchmark for denial write-offs, as shares of gross claim value.
CALIBRATION_BAND = (0.03, 0.05)


def with_claim_value(
    base: float, low: float, high: float, assumptions: Assumptions = ASSUMPTIONS
) -> Assumptions:
    """Return the assumptions with the claim value replaced by one derived from payment data."""
    derived = replace(
        CLAIM_VALUE, base=base, low=low, high=high, source=DERIVED_FROM_PAYMENTS
    )
    return tuple(
        derived if assumption.name == derived.name else assumption
        for assumption in assumptions
    )


def with_base_values(
    assumptions: Assumptions, overrides: Mapping[str, float]
) -> Assumptions:
    """Return the assumptions with base values overridden by name. Each must be within its assumption's bounds."""
    by_name = {assumption.name: assumption for assumption in assumptions}
    for name, value in overrides.items():
        if name not in by_name:
            raise ValueError(
                f"There is no assumption '{name}'; choose from {', '.join(by_name)}"
            )
        if not by_name[name].low <= value <= by_name[name].high:
            raise ValueError(
                f"{name} must lie between {by_name[name].low} and {by_name[name].high}"
            )
        by_name[name] = replace(by_name[name], base=value, source="Set for this run")
    return tuple(by_name.values())


@dataclass(frozen=True)
class ReportCase:
    """The provider modeled in the reports: its annual claim volume and any assumption overrides."""

    annual_claims: int = STANDARD_ANNUAL_CLAIMS
    assumed: Mapping[str, float] = field(default_factory=dict)


STANDARD_CASE = ReportCase()
