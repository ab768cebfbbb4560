"""The daily end-to-end run: ETL job, then model build, then model tests.

Each step runs only after the previous one succeeded; a failed step is retried
before it counts as failed, and every later step is then skipped. No run date
limits the input and every output is replaced in full, so a rerun after a stop
repeats all steps and leaves the same outputs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators import quality
from waybill.plans import etl, mart
from waybill.sources.tables import Sources

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"


class StepFailed(RuntimeError):
    """A step ran to completion but its result means failure."""


@dataclass
class StepOutcome:
    step: str
    position: int
    outcome: str
    attempts: int = 0
    error: str | None = None


def run_steps(steps: list[tuple[str, Callable[[], None]]], retries: int = 2) -> list[StepOutcome]:
    """Run ``steps`` in order, each up to ``1 + retries`` times; after a failure
    the remaining steps are skipped."""
    outcomes: list[StepOutcome] = []
    failed = False
    for position, (name, action) in enumerate(steps, start=1):
        if failed:
            outcomes.append(StepOutcome(name, position, SKIPPED))
            continue
        outcome = StepOutcome(name, position, FAILED)
        for attempt in range(1, retries + 2):
            outcome.attempts = attempt
            try:
                action()
            except Exception as exc:
                outcome.error = f"{type(exc).__name__}: {exc}"
                continue
            outcome.outcome = SUCCEEDED
            outcome.error = None
            break
        failed = outcome.outcome == FAILED
        outcomes.append(outcome)
    return outcomes


def run_daily(
    spark: SparkSession,
    sources: Sources,
    output_path: str,
    database: str,
    retries: int = 2,
) -> list[StepOutcome]:
    """ETL (fails unless the gate passes), models (fail only on an error),
    tests (fail if any of the eleven tests has failures).

    When the gate refuses the processed rows, the ETL job's next attempt counts, checks and
    gates those stored rows again; after any other error it builds them anew.
    """
    built: dict[str, mart.Models] = {}
    stored: dict[str, DataFrame] = {}

    def etl_step() -> None:
        try:
            if "processed" not in stored:
                stored["processed"] = etl.store_processed(sources)
            etl.run_etl(spark, sources, output_path, raise_on_failure=True, show=False, processed=stored["processed"])
        except quality.QualityGateError:
            raise
        except Exception:
            stored.clear()
            raise

    def models_step() -> None:
        built["models"] = mart.build_models(spark, sources, database)

    def tests_step() -> None:
        results = mart.run_model_tests(mart.published_models(built["models"]))
        failing = results.where(~F.col("passed")).count()
        if failing:
            raise StepFailed(f"{failing} model tests failed")

    return run_steps([("etl", etl_step), ("models", models_step), ("tests", tests_step)], retries)


def outcomes_frame(spark: SparkSession, outcomes: list[StepOutcome]) -> DataFrame:
    """The step outcomes as rows of ``step, position, outcome``."""
    return spark.createDataFrame(
        [(o.step, o.position, o.outcome) for o in outcomes], "step string, position int, outcome string"
    )
