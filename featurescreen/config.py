"""Settings of a screening run, kept in one immutable object.

Defaults: ten equal-frequency bins, an IV floor of 0.01,
a correlation ceiling of 0.8, a missing-share ceiling of 0.8, -9999 as the fill value, twenty score
bands and a 30-tree boosted model of depth 4.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Boosted-tree settings of the report's model, by their usual gradient-boosting names.
DEFAULT_MODEL_PARAMS: tuple[tuple[str, object], ...] = (
    ("max_depth", 4),
    ("n_estimators", 30),
    ("learning_rate", 0.05),
    ("subsample", 0.8),
    ("colsample_bytree", 0.8),
    ("reg_lambda", 0.5),
    ("reg_alpha", 0.5),
    ("gamma", 0.5),
    ("min_child_weight", 5),
    ("eval_metric", "auc"),
    ("random_state", 42),
)

SECTIONS = ("overview", "tag_effect", "distribution", "importance", "selection", "model")


@dataclass(frozen=True)
class ScreenConfig:
    """Everything that changes the result of a screening run."""

    target: str = "target"
    id_col: str | None = None
    fill_value: float = -9999.0
    nbins: int = 10
    binning: str = "freq"  # "freq" for equal-frequency bins, "chimerge" for supervised merging
    iv_threshold: float = 0.01
    iv_upper: float | None = None
    corr_threshold: float = 0.8
    empty_threshold: float = 0.8
    select_method: str = "default"  # "default" or "custom" (adds a missing-share test on train)
    split: bool = False
    test_size: float = 0.3
    seed: str = "42"
    tag_max_values: int = 5
    continuous_min_unique: int = 10
    split_num: int = 20
    tune: bool = False
    n_trials: int = 10
    model_params: tuple[tuple[str, object], ...] = DEFAULT_MODEL_PARAMS
    sections: tuple[str, ...] = SECTIONS
    density_cells: int = 512
    density_points: int = 128

    def with_(self, **changes) -> "ScreenConfig":
        return replace(self, **changes)

    @property
    def params(self) -> dict[str, object]:
        return dict(self.model_params)


@dataclass(frozen=True)
class ChiMergeConfig:
    """Supervised chi-square merging of fine equal-frequency bins."""

    start_bins: int = 100
    max_bins: int = 10
    critical_value: float = 4.217885  # chi-square at one degree of freedom for significance 0.04
    min_share: float = 0.01
