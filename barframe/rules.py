"""Trading rules: tier labels, thresholds and signal bands."""

from dataclasses import dataclass

# Tier labels, indexed by the number of momentum conditions met. "None" is a label, not a null.
NO_TIER = "None"
SILVER = "Silver Pick"
GOLDEN = "Golden Pick"
DIAMOND = "Diamond Pick"
TIERS = (NO_TIER, SILVER, GOLDEN, DIAMOND)

# The two record types in the backtest log.
PICK_METRICS = "Original Picks"
SIGNAL_METRICS = "New Signals"

# Holding period, in calendar days, over which a pick or signal is evaluated.
HOLDING_DAYS = 5


@dataclass(frozen=True)
class MomentumRules:
    """Thresholds for the four momentum conditions, and whether the CCI condition adds to the score."""

    rsi_min: float = 55
    williams_min: float = -22
    cci_limit: float = 200
    count_cci: bool = False


STANDARD_RULES = MomentumRules()
RULES_WITH_CCI = MomentumRules(count_cci=True)


@dataclass(frozen=True)
class Band:
    """An interval with an inclusive upper bound and an optionally inclusive lower bound."""

    low: float
    high: float
    includes_low: bool = False


@dataclass(frozen=True)
class Signal:
    """A compound signal: its stored name, its report label and the bands that trigger it."""

    name: str
    label: str
    rsi: Band
    williams_r: Band


# Early, sustained and mature momentum. The RSI bands are disjoint, so at most one signal triggers.
SIGNALS = (
    Signal(
        "signal_1",
        "Signal 1",
        Band(55, 60, includes_low=True),
        Band(-22, -16, includes_low=True),
    ),
    Signal("signal_2", "Signal 2", Band(60, 65), Band(-20, -9)),
    Signal("signal_3", "Signal 3", Band(65, 70), Band(-16, -2)),
)
NO_SIGNAL_LABEL = "None of the new signals triggered"


@dataclass(frozen=True)
class ZoneThresholds:
    """Thresholds beyond which an oscillator is classified as overbought or oversold."""

    indicator: str
    overbought: float
    oversold: float


ZONES = {
    "rsi_zone": ZoneThresholds("rsi", 70, 30),
    "mfi_zone": ZoneThresholds("mfi", 80, 20),
    "williams_zone": ZoneThresholds("williams_r", -20, -80),
    "cci_zone": ZoneThresholds("cci", 200, -200),
}
