"""Data leakage checks for feature lists."""

from __future__ import annotations

import re
import warnings
from collections.abc import Sequence

from meterflow.settings import D2, D3, SETTLED

# Columns that hold the target, a prediction, a residual, a flag or a plausibility label. Columns
# derived from them, such as lags, share the same prefix.
_FORBIDDEN = re.compile(
    r"(consumption_gt|gt|groundtruth"
    r"|pred|prediction|consumption_forecast"
    r"|residual|abs_residual|signed_error|abs_error|error|res_mean|res_std|z"
    r"|anomaly|only_z|only_iqr|any_anom|raw_flag|clean_flag"
    r"|plaus|plausibility)(_.*)?",
    re.IGNORECASE,
)

# Substrings that may indicate leakage. They also occur in harmless names, such as "length".
SUSPICIOUS_FRAGMENTS = ("gt", "target", "label", "residual", "anomaly", "plaus")


class LeakageError(ValueError):
    """Raised when training would use information that isn't available at inference time."""


def classify_feature(name: str) -> str:
    """Classify a feature as ``forbidden``, ``suspicious`` or ``ok`` based only on its name."""
    if _FORBIDDEN.fullmatch(name):
        return "forbidden"
    return (
        "suspicious"
        if any(part in name.lower() for part in SUSPICIOUS_FRAGMENTS)
        else "ok"
    )


def filter_features_by_verdict(features: Sequence[str], verdict: str) -> list[str]:
    """Return the features classified as ``verdict``."""
    return [name for name in features if classify_feature(name) == verdict]


def warn_suspicious_features(features: Sequence[str]) -> None:
    """Warn about features whose names suggest leakage and need manual review."""
    if suspicious := filter_features_by_verdict(features, "suspicious"):
        warnings.warn(f"These features may leak: {', '.join(suspicious)}", stacklevel=2)


def check_features(features: Sequence[str], target: str = SETTLED) -> None:
    """Raise ``LeakageError`` for forbidden or target-leaking features; warn about suspicious ones."""
    leaking_cols = (target, "delta_d3_d2") if target in (D2, D3) else (target,)
    forbidden = [
        name
        for name in features
        if classify_feature(name) == "forbidden"
        or name.partition("_roll")[0] in leaking_cols
    ]
    if forbidden:
        raise LeakageError(f"These columns can't be features: {', '.join(forbidden)}")
    warn_suspicious_features(features)


def check_known_at_d2(features: Sequence[str]) -> None:
    """Run ``check_features`` and also reject features derived from the D+3 snapshot."""
    check_features(features)
    if d3_features := [name for name in features if "d3" in name.lower().split("_")]:
        raise LeakageError(
            f"These features aren't known at D+2: {', '.join(d3_features)}"
        )
