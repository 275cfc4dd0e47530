"""Hand-worked cases of the report rules and the BI view rules."""

import pytest
from seatlens.rules import AuditRules

TERM, ZOMBIE, RISK = (
    "Terminated Employee (Wasted License)",
    "Zero Usage in 30 Days (Zombie License)",
    "Low Usage (At-Risk License)",
)


def test_inactivity_setting_is_checked():
    with pytest.raises(ValueError):
        AuditRules(inactivity_threshold_days=0)
    assert AuditRules.from_env({"LOW_USAGE_THRESHOLD": "9"}).low_usage_threshold == 9
