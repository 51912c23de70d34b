"""Configuration for the two device families, so that both can share the same operators."""

from dataclasses import dataclass

HEALTH_CLASSES = ("optimal", "degraded", "critical")
SEED = 42


@dataclass(frozen=True)
class Family:
    """Configuration for an access line type: model features, trend signal and random forest hyperparameters."""

    name: str
    features: tuple[str, ...]
    metadata: tuple[str, ...]
    signal: str
    signal_prefix: str
    threshold: float
    forest_depth: int
    smallest_split: int

    @property
    def table(self) -> str:
        """Name of the family's raw readings table."""
        return f"{self.name}_readings"

    @property
    def has_vendors(self) -> bool:
        """Whether the family has multiple vendors, in which case reports are broken down by vendor."""
        return "vendor" in self.metadata


FIBRE = Family(
    name="fibre",
    features=("temperature_c", "rx_power_dbm", "bias_current_ua", "supply_voltage_v"),
    metadata=("vendor", "city"),
    signal="rx_power_dbm",
    signal_prefix="rx",
    threshold=-28.0,
    forest_depth=7,
    smallest_split=10,
)

COPPER = Family(
    name="copper",
    features=(
        "downstream_curr_rate_kbps",
        "downstream_max_rate_kbps",
        "snr_margin_down_db",
        "attenuation_down_db",
        "crc_errors_total",
    ),
    metadata=("city",),
    signal="snr_margin_down_db",
    signal_prefix="snr",
    threshold=6.0,
    forest_depth=6,
    smallest_split=15,
)

FAMILIES = (FIBRE, COPPER)
FAMILY_NAMES = tuple(family.name for family in FAMILIES)
ALL_FEATURES = FIBRE.features + COPPER.features
MAIN_VENDORS = ("ZORVEK", "QUILMA")
