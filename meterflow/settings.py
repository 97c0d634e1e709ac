"""Column names, feature lists and default settings for the study."""

from __future__ import annotations

from dataclasses import dataclass

# The settled value and its snapshots two and three days after delivery.
SETTLED = "consumption_gt"
D2 = "consumption_d2"
D3 = "consumption_d3"
CONSUMPTION_COLUMNS = (SETTLED, D2, D3)

# Label columns and verdict values from the utility's plausibility rules.
LABEL_D2 = "plaus_d2_15m"
LABEL_D3 = "plaus_d3_15m"
PLAUSIBLE = 1
IMPLAUSIBLE = -1

STUDY_YEAR = 2025
TRAIN_SHARE = 0.8
N_FOLDS = 4
SEED = 42

# Lag offsets and rolling window sizes, in rows.
LAGS = (1, 2, 4, 24)
ROLLING_WIDTHS = (4, 24)

# Random forest features, in feature vector order.
FOREST_FEATURES = (
    "consumption_d2",
    "consumption_d3",
    "delta_d3_d2",
    "feedin_d2",
    "feedin_d3",
    "measured_d2",
    "measured_d3",
    "pv_d2",
    "pv_d3",
    "temp_d2",
    "temp_d3",
    "rad_d2",
    "rad_d3",
    "hour",
    "dayofweek",
    "month",
)

D2_HISTORY = (
    *(f"{D2}_lag{lag}" for lag in LAGS),
    *(f"{D2}_roll{width}" for width in ROLLING_WIDTHS),
)

# Gradient boosting features, in feature vector order. Several are not available until D+3.
BOOSTED_FEATURES = (
    "consumption_d2",
    "delta_d3_d2",
    "measured_d2",
    "temp_d2",
    "temp_d3",
    "rad_d2",
    "rad_d3",
    "pv_d2",
    "pv_d3",
    "feedin_d2",
    "feedin_d3",
    "hour",
    "dayofweek",
    "month",
    *D2_HISTORY,
)

# Features available at the D+2 decision point.
D2_ONLY_FEATURES = (
    "consumption_d2",
    *D2_HISTORY,
    "measured_d2",
    "feedin_d2",
    "pv_d2",
    "temp_d2",
    "rad_d2",
    "hour",
    "dayofweek",
    "month",
)

# D+2 features without lags or rolling windows, for predicting the next day's snapshot.
D2_SNAPSHOT_FEATURES = (
    "consumption_d2",
    "feedin_d2",
    "measured_d2",
    "pv_d2",
    "temp_d2",
    "rad_d2",
    "hour",
    "dayofweek",
    "month",
)

# IQR multipliers for the first-stage (sensitive) and second-stage (strict) fences.
SENSITIVE_MULTIPLIER = 1.5
STRICT_MULTIPLIER = 2.5

# Second-stage threshold in kWh, fixed to allow scoring without training data.
FROZEN_THRESHOLD = 0.027173

# Settled values within this tolerance of zero are excluded from percentage errors.
MAPE_GUARD = 1e-6


@dataclass(frozen=True)
class DetectorSettings:
    """Settings for the consensus rule.

    Attributes:
        window: z-score window size in rows, including the current row; 96 rows are one day.
        z_limit: number of standard deviations beyond which a residual is flagged.
        multiplier: IQR multiplier for the upper fence.
        min_run: minimum number of consecutive flags needed to pass the run-length filter.
    """

    window: int = 96
    z_limit: float = 3.0
    multiplier: float = SENSITIVE_MULTIPLIER
    min_run: int = 2
