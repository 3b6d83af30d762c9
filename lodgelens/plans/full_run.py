"""Resumable pipeline that runs all analysis stages for a snapshot in order.

Stages communicate only through persisted outputs. Each output records the inputs and settings
that produced it, so a stage is complete if and only if all of its outputs are up to date.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lodgelens.config import DEFAULT_SETTINGS, Settings
from lodgelens.plans.cleaning import CLEAN_LISTINGS, store_clean_listings
from lodgelens.plans.hypotheses import HYPOTHESIS_REPORT, publish_hypotheses
from lodgelens.plans.market import Market, StarMarket
from lodgelens.plans.price_regression import (
    CORRELATION_REPORT,
    INTERVALS_REPORT,
    REGRESSION_REPORT,
    publish_regression,
)
from lodgelens.plans.quality import quality_report
from lodgelens.plans.star_schema import STAR_TABLES, store_star_schema
from lodgelens.session import map_concurrently, create_small_dataframe
from lodgelens.sources.schemas import DATASETS
from lodgelens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

QUALITY_REPORT = "quality_report.json"


@dataclass(frozen=True)
class Stage:
    run: Callable[[Market], object]
    outputs: tuple[str, ...]
    needs: tuple[str, ...] = ()


def _run_profiling(market: Market) -> None:
    tables = {dataset.name: market.snapshot.table(dataset) for dataset in DATASETS}
    market.warehouse.write_json(QUALITY_REPORT, quality_report(market, tables))


def _run_star_schema_build(market: Market) -> None:
    store_star_schema(market, market.warehouse.read(CLEAN_LISTINGS))


def _run_hypothesis_tests(market: Market) -> None:
    publish_hypotheses(StarMarket(market))


def _run_regression(market: Market) -> None:
    publish_regression(StarMarket(market))


STAGES = {
    "profile": Stage(_run_profiling, (QUALITY_REPORT,)),
    "clean": Stage(store_clean_listings, (CLEAN_LISTINGS,)),
    "model": Stage(_run_star_schema_build, STAR_TABLES, needs=(CLEAN_LISTINGS,)),
    "test": Stage(_run_hypothesis_tests, (HYPOTHESIS_REPORT,), needs=STAR_TABLES),
    "regress": Stage(
        _run_regression,
        (INTERVALS_REPORT, CORRELATION_REPORT, REGRESSION_REPORT),
        needs=("fact_listing",),
    ),
}


def snapshot_full_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    stage: str | None = None,
) -> DataFrame:
    """Run incomplete stages, from profiling to regression, and return entry counts per output.

    If ``stage`` is given, run only that stage, even if complete, and overwrite its outputs.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"stage must be one of {list(STAGES)}")
    market = Market(spark, data_dir, settings)
    warehouse = market.warehouse
    stage_names = [stage] if stage else list(STAGES)
    for name in stage_names:
        if stage is None and all(map(warehouse.is_current, STAGES[name].outputs)):
            logger.info("Stage %s is already finished", name)
            continue
        unmet_deps = [
            output for output in STAGES[name].needs if not warehouse.is_current(output)
        ]
        if unmet_deps:
            raise ValueError(
                f"stage {name} needs a current {unmet_deps[0]}: run earlier stages first"
            )
        logger.info("Running stage %s", name)
        STAGES[name].run(market)

    def summarise_output(stage_output: tuple[str, str]) -> dict[str, object]:
        name, output = stage_output
        n_entries = _count_entries(warehouse, output)
        return {
            "stage": name,
            "output": output.partition(".")[0],
            "n_entries": n_entries,
        }

    outputs = [
        (name, output) for name in stage_names for output in STAGES[name].outputs
    ]
    rows = map_concurrently(spark, summarise_output, outputs)
    return create_small_dataframe(
        spark, rows, "stage string, output string, n_entries bigint"
    )


def _count_entries(warehouse: Warehouse, output: str) -> int:
    if output == QUALITY_REPORT:
        return sum(
            len(table["columns"]) for table in warehouse.read_json(output)["tables"]
        )
    if output.endswith(".json"):
        content = warehouse.read_json(output)
        return len(content) if isinstance(content, list) else 1
    if output.endswith(".csv"):
        return warehouse.read_csv(output).count()
    return warehouse.read(output).count()
