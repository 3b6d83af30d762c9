"""Market study settings. Running the jobs on another market only requires a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any


@dataclass(frozen=True)
class Limits:
    """Domain limits that listings are validated against. Violations never drop rows."""

    price_min: float = 0.0
    price_max: float | None = None
    latitude_range: tuple[float, float] = (-90.0, 90.0)
    longitude_range: tuple[float, float] = (-180.0, 180.0)
    min_nights_floor: int = 1


@dataclass(frozen=True)
class ModelSettings:
    """Cross-validation settings and hyperparameters for the three price model families."""

    folds: int = 5
    ridge_penalty: float = 0.001
    forest_trees: int = 24
    forest_depth: int = 7
    boosting_trees: int = 16
    boosting_depth: int = 3
    boosting_step: float = 0.25
    min_leaf_rows: int = 10
    # Each concurrent fit caches its own copy of the training data. Parallelism drops below
    # ``parallel_fits`` if these copies would exceed ``cache_mb_per_core``.
    parallel_fits: int = 10
    cache_mb_per_core: int = 256
    # Model family to explain with Shapley values: random_forest or boosted_trees.
    explained_family: str = "random_forest"

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        if self.explained_family not in ("random_forest", "boosted_trees"):
            raise ValueError("explained_family must be random_forest or boosted_trees")


@dataclass(frozen=True)
class Settings:
    """Market- and study-specific configuration.

    Attributes:
        market_name: Market name shown in reports.
        snapshot_date: Crawl date shown in reports.
        data_dir: Default input directory for the CLI.
        output_dir: Warehouse directory. If unset, each job writes to a new directory under
            ``spark.checkpoint.dir``.
        scratch_output: Whether to allow that fallback. If false, jobs that need it fail fast.
        database: Existing catalog database in which rebuilt tables are also registered.
        sentinel_price: Placeholder that hosts enter instead of a real price.
        chart_price_cap: Descriptive figures use prices below this; tests and models use all.
        min_group_size: Minimum number of valid prices for an area's statistics to be reliable.
        weekend_days: Day-of-week numbers, where 0 is Sunday.
        festival_months: Months in which events drive demand.
        many_reviews_above: Review count above which a listing is considered established.
        confidence: Confidence level for all intervals.
        bootstrap_resamples: Number of resamples per bootstrap interval.
        normality_sample_size: Maximum sample size for normality checks.
        high_vif_above: Variance inflation factor above which a predictor is flagged.
        max_category_levels: Maximum number of room types encoded in the regression. The system
            of equations grows quadratically with this; exceeding it raises an error.
        seed: Random seed for all samples, folds and models.
        stream_batches: Number of micro-batches that a stream splits its backlog into.
        paths: Path overrides for inputs outside the input directory, keyed by name: listings,
            calendar, reviews, neighbourhoods, boundaries or deliveries.
    """

    market_name: str = "unnamed market"
    snapshot_date: str | None = None
    data_dir: str | None = None
    output_dir: str | None = None
    scratch_output: bool = True
    database: str | None = None
    sentinel_price: float = 9999.0
    chart_price_cap: float = 1000.0
    min_group_size: int = 10
    weekend_days: tuple[int, ...] = (0, 6)
    festival_months: tuple[int, ...] = (8,)
    many_reviews_above: int = 10
    confidence: float = 0.95
    bootstrap_resamples: int = 1000
    normality_sample_size: int = 5000
    high_vif_above: float = 5.0
    max_category_levels: int = 1000
    seed: int = 42
    stream_batches: int = 3
    paths: Mapping[str, str] = field(default_factory=dict)
    limits: Limits = Limits()
    model: ModelSettings = ModelSettings()

    def __post_init__(self) -> None:
        if not 0 < self.confidence < 1:
            raise ValueError("confidence must lie strictly between 0 and 1")


DEFAULT_SETTINGS = Settings()


def load_settings(path: str | Path) -> Settings:
    """Read settings from a TOML file with optional ``paths``, ``limits`` and ``model`` sections."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if "snapshot_date" in config:
        config["snapshot_date"] = str(config["snapshot_date"])
    try:
        limits = Limits(**_lists_to_tuples(config.pop("limits", {})))
        model = ModelSettings(**config.pop("model", {}))
        return Settings(limits=limits, model=model, **_lists_to_tuples(config))
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error


def _lists_to_tuples(config: dict[str, Any]) -> dict[str, Any]:
    return {
        key: tuple(item) if isinstance(item, list) else item
        for key, item in config.items()
    }
