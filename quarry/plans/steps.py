"""Ordered whole-table steps with per-step row counts.

Built-in steps are looked up by name; callers add their own. Row counts are gathered with
``DataFrame.observe`` while the final result is computed, so counting adds no extra pass over
the data. An unknown step name fails before anything runs, and a failing step fails the chain.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import dedup_rows
from quarry.operators.quality import correct_counts

Step = Callable[[DataFrame], DataFrame]

BUILT_IN: dict[str, Step] = {
    "dedup_rows": dedup_rows,
    "correct_counts": correct_counts,
}


class StepFailed(RuntimeError):
    """A step raised while building or running the chain."""


class StepChain:
    def __init__(self, steps: dict[str, Step] | None = None):
        self.steps: dict[str, Step] = dict(BUILT_IN)
        self.steps.update(steps or {})

    def add(self, name: str, step: Step) -> "StepChain":
        self.steps[name] = step
        return self

    def run(self, df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, list[tuple[str, Observation]]]:
        """Apply the named steps in order. Returns the result and an observation per step
        (input first) holding its row count once the result has been computed."""
        unknown = [n for n in order if n not in self.steps]
        if unknown:
            raise KeyError(f"unknown steps: {unknown}")
        observations = []
        obs = Observation("input")
        out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        observations.append(("input", obs))
        for i, name in enumerate(order):
            try:
                out = self.steps[name](out)
            except Exception as exc:
                raise StepFailed(f"step {name} failed") from exc
            obs = Observation(f"step{i}_{name}")
            out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
            observations.append((name, obs))
        return out, observations


def run_report(
    spark: SparkSession, chain: StepChain, df: DataFrame, order: Sequence[str], sink: str
) -> DataFrame:
    """Run the chain, write its result to ``sink`` (the single pass that fills every count)
    and return one row per step: position, name and rows after it."""
    out, observations = chain.run(df, order)
    try:
        out.write.mode("overwrite").parquet(sink)
    except Exception as exc:
        raise StepFailed("the step chain failed while running") from exc
    rows = [(i, name, obs.get.get("rows")) for i, (name, obs) in enumerate(observations)]
    return spark.createDataFrame(rows, "position int, step string, rows bigint")
