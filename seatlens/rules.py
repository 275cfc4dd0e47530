"""Business rules of the waste audit.

The report classifier is configurable: the at-risk bound, the three waste
labels and an inactivity window.  The inactivity window is validated but does
not enter any rule; the 30-day login count in the usage snapshot already fixes
the window, and giving the setting a meaning would change the answers.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

# Labels of the report classifier (defaults) and of the BI views (fixed).
LABEL_TERMINATED = "Terminated Employee (Wasted License)"
LABEL_ZOMBIE = "Zero Usage in 30 Days (Zombie License)"
LABEL_AT_RISK = "Low Usage (At-Risk License)"
LABEL_HEALTHY = "Active & Used"

VIEW_LABEL_TERMINATED = "Terminated Employee"
VIEW_LABEL_ZOMBIE = "Zombie License"
VIEW_LABEL_AT_RISK = "At-Risk License"
VIEW_AT_RISK_BOUND = 4


@dataclass(frozen=True)
class AuditRules:
    """Settings of the report classifier.

    low_usage_threshold: inclusive upper bound of the at-risk tier.
    inactivity_threshold_days: must be at least 1; changes no result.
    """

    low_usage_threshold: float = 4
    inactivity_threshold_days: int = 30
    label_terminated: str = LABEL_TERMINATED
    label_zombie: str = LABEL_ZOMBIE
    label_at_risk: str = LABEL_AT_RISK
    label_healthy: str = LABEL_HEALTHY

    def __post_init__(self) -> None:
        if self.inactivity_threshold_days < 1:
            raise ValueError(
                f"inactivity_threshold_days must be at least 1, got {self.inactivity_threshold_days}"
            )
        labels = [self.label_terminated, self.label_zombie, self.label_at_risk]
        if self.label_healthy in labels:
            raise ValueError("the healthy label must differ from the three waste labels")

    @classmethod
    def from_env(cls, environ: dict[str, str] | None = None) -> "AuditRules":
        """Build rules from LOW_USAGE_THRESHOLD, INACTIVITY_THRESHOLD_DAYS and
        WASTE_LABEL_TERMINATED / _ZOMBIE / _AT_RISK, falling back to defaults."""
        env = os.environ if environ is None else environ
        base = cls()
        return cls(
            low_usage_threshold=float(env.get("LOW_USAGE_THRESHOLD", base.low_usage_threshold)),
            inactivity_threshold_days=int(
                env.get("INACTIVITY_THRESHOLD_DAYS", base.inactivity_threshold_days)
            ),
            label_terminated=env.get("WASTE_LABEL_TERMINATED", base.label_terminated),
            label_zombie=env.get("WASTE_LABEL_ZOMBIE", base.label_zombie),
            label_at_risk=env.get("WASTE_LABEL_AT_RISK", base.label_at_risk),
        )


DEFAULT_RULES = AuditRules()

# A stricter preset with plain-language labels: seats used up to nine times in
# thirty days count as rarely used.
PLAIN_LANGUAGE_RULES = AuditRules(
    low_usage_threshold=9,
    inactivity_threshold_days=45,
    label_terminated="Seat of departed employee",
    label_zombie="Idle seat",
    label_at_risk="Rarely used seat",
)
