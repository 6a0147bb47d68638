"""Business parameters for staging, forecasts and cohort reports."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from revtally.vocabulary import ONE_YEAR, TWO_YEAR


@dataclass(frozen=True)
class Settings:
    """Parameters that a finance team can override. Omitted fields use their defaults."""

    # Assumed signup date for every snapshot customer, since the snapshot has no dates.
    anchor: date = date(2019, 1, 1)

    # Contract-to-plan mapping, matched ignoring case and leading or trailing spaces, and the
    # fallback plan for unmapped contracts.
    contract_plans: Mapping[str, str] = field(
        default_factory=lambda: {ONE_YEAR: "pro", TWO_YEAR: "enterprise"}
    )
    other_plan: str = "starter"

    # Trailing window for average growth (counting only months with data) and forecast horizon.
    trailing_months: int = 6
    horizon_months: int = 3

    # Earliest cohort included in the recent signups report.
    recent_cohorts_from: date = date(2022, 1, 1)

    def __post_init__(self) -> None:
        if self.trailing_months < 1 or self.horizon_months < 0:
            raise ValueError("a forecast needs a trailing month, and can't look back")


DEFAULTS = Settings()
