"""Log training runs using the `experiment_runs` schema, so the same reports can read the log and the table."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from blotter.sources import files
from blotter.sources.tables import SCHEMAS
from blotter.sources.workspace import Workspace

RUNS_DIR = "runs"


@dataclass(frozen=True)
class RunLog:
    """Logs the model fits of one training run. Repeating a fit with the same `training_id` overwrites its record."""

    workspace: Workspace
    training_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def record(
        self, experiment: str, run_name: str, params: Mapping, metrics: Mapping
    ) -> None:
        """Log a completed fit. Non-numeric `metrics` are ignored."""
        run_id = f"{self.training_id}-{run_name}"
        run = {
            "run_id": run_id,
            "experiment": experiment,
            "run_name": run_name,
            "status": "FINISHED",
            "start_time": datetime.now(UTC).isoformat(timespec="microseconds"),
            "metrics": [
                {"name": f"metrics.{name}", "value": float(value)}
                for name, value in metrics.items()
                if isinstance(value, int | float)
            ],
            "params": [
                {"name": f"params.{name}", "value": str(value)}
                for name, value in params.items()
            ],
        }
        files.write_text(
            self.workspace.spark,
            self.workspace.path_to_write(f"{RUNS_DIR}/{run_id}.json"),
            json.dumps(run),
        )

    def runs(self) -> DataFrame:
        """Return all runs logged in the workspace, including those from earlier training runs."""
        return self.workspace.read_records(RUNS_DIR, SCHEMAS["experiment_runs"])
