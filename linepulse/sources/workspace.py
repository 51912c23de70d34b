"""Output locations and reports for jobs."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from linepulse.session import log
from linepulse.toolkit import files
from linepulse.toolkit.scratch import create_scratch_folder


def collect_summary(summary: DataFrame) -> list[dict]:
    """Collect a small summary, such as one row per family or vendor, as a sorted list of dicts for a report."""
    return [row.asDict() for row in sorted(summary.collect())]


@dataclass(frozen=True)
class Workspace:
    """The output folder of one or more jobs. Jobs that share a workspace can read each other's results."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Workspace":
        """Return a workspace rooted at ``output_dir``, or at a new scratch folder if none is given."""
        return cls(
            spark,
            str(output_dir).rstrip("/") if output_dir else create_scratch_folder(spark),
        )

    def path(self, *parts: str) -> str:
        """Return a path under the workspace root."""
        return "/".join((self.root, *parts))

    def report(self, job: str, **metrics: Any) -> None:
        """Log a job's metrics and write them to ``reports/<job>.json``."""
        log.info("%s: %s", job, json.dumps(metrics, ensure_ascii=False, default=str))
        files.write_json(self.spark, self.path("reports", f"{job}.json"), metrics)
