"""Scoring and stream parameters.

Every value here becomes a literal in a Spark expression, so Catalyst folds
them into the generated code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScoringParams:
    """Thresholds and weights of the three risk signals.

    velocity_threshold is lambda of the velocity signal, amount_threshold is T
    and amount_slope k of the logistic amount signal, deviation_threshold is R
    of the deviation signal. Weights combine the signals by a weighted
    noisy-OR; the two cut-offs map the rounded probability to a level.
    """

    velocity_threshold: float = 5.0
    amount_threshold: float = 1000.0
    amount_slope: float = 0.01
    deviation_threshold: float = 3.0
    high_cutoff: float = 0.8
    medium_cutoff: float = 0.4
    velocity_weight: float = 0.4
    amount_weight: float = 0.4
    deviation_weight: float = 0.2
    window: str = "1 minute"

    def __post_init__(self) -> None:
        for name in ("velocity_weight", "amount_weight", "deviation_weight"):
            value = getattr(self, name)
            if not 0.0 <= value <= 1.0:
                raise ValueError(f"{name} must lie in [0, 1], got {value}")
        if self.medium_cutoff > self.high_cutoff:
            raise ValueError("medium_cutoff must not exceed high_cutoff")
        if self.amount_slope <= 0:
            raise ValueError("amount_slope must be positive")

    def with_window(self, window: str) -> "ScoringParams":
        return ScoringParams(**{**self.__dict__, "window": window})


# The three parameter sets: the production defaults, the defaults over UTC-day
# windows, and a sensitive set with lower thresholds and larger weights.
DEFAULT = ScoringParams()
DAILY = ScoringParams(window="1 day")
SENSITIVE = ScoringParams(
    velocity_threshold=4.0,
    amount_threshold=300.0,
    deviation_threshold=2.0,
    velocity_weight=0.6,
    amount_weight=0.6,
    deviation_weight=0.4,
    window="1 day",
)


@dataclass(frozen=True)
class StreamParams:
    """Event-time settings of the windowed stream."""

    watermark_delay: str = "2 minutes"
    window: str = "1 minute"
    topic: str = "card-payments"


STREAM = StreamParams()

# Decimal places kept when money is summed.
MONEY_SCALE = 8
