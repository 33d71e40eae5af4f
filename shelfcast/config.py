"""Settings for feature engineering, backtests and training runs."""

from __future__ import annotations

from dataclasses import dataclass

# Lags and window lengths of the model features, counted in rows of a series.
LAGS = (1, 7, 14, 28)
WINDOWS = (7, 28)
WARMUP_DAYS = max(*LAGS, *WINDOWS)

# A training run selects the top N series by units sold, subject to this minimum total.
TOP_N_SERIES = 20
MIN_TOTAL_SALES = 500


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the per-series gradient-boosted trees."""

    n_estimators: int = 800
    learning_rate: float = 0.03
    max_depth: int = 8
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    reg_lambda: float = 1.0
    random_state: int = 42
    max_bin: int = 256

    def __post_init__(self) -> None:
        _require(self.n_estimators >= 1, "n_estimators must be at least 1")
        _require(
            0 < self.learning_rate <= 1, "learning_rate must be above 0 and at most 1"
        )
        _require(self.max_depth >= 1, "max_depth must be at least 1")
        _require(0 < self.subsample <= 1, "subsample must be above 0 and at most 1")
        _require(
            0 < self.colsample_bytree <= 1,
            "colsample_bytree must be above 0 and at most 1",
        )
        _require(self.reg_lambda >= 0, "reg_lambda must not be negative")
        _require(self.max_bin >= 2, "max_bin must be at least 2")


@dataclass(frozen=True)
class FoldSettings:
    """Backtest fold settings. Test windows are counted back from the last day of a series."""

    horizon_days: int = 28
    n_folds: int = 3
    step_days: int = 28
    min_train_days: int = 180

    def __post_init__(self) -> None:
        _require(self.horizon_days >= 1, "horizon_days must be at least 1")
        _require(self.n_folds >= 1, "n_folds must be at least 1")
        _require(self.step_days >= 1, "step_days must be at least 1")
        _require(self.min_train_days >= 0, "min_train_days must not be negative")

    @property
    def reach(self) -> int:
        """The number of rows from the earliest fold's last training day to the end of the series."""
        return (self.n_folds - 1) * self.step_days + self.horizon_days + 1


@dataclass(frozen=True)
class TrainingSettings:
    """Series selection and model settings for a training run.

    ``top_n_series=None`` selects all series that meet ``min_total_sales``. ``series_per_save`` is the checkpoint
    interval, which limits the work lost if a run is interrupted; by default it scales with the cluster size.
    """

    top_n_series: int | None = TOP_N_SERIES
    min_total_sales: int = MIN_TOTAL_SALES
    folds: FoldSettings = FoldSettings()
    trees: TreeSettings = TreeSettings()
    skip_short_series: bool = False
    series_per_save: int | None = None

    def __post_init__(self) -> None:
        _require(
            self.top_n_series is None or self.top_n_series >= 1,
            "top_n_series must be at least 1",
        )
        _require(
            self.series_per_save is None or self.series_per_save >= 1,
            "series_per_save must be at least 1",
        )
