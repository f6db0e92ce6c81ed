"""Result type for batch jobs."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from clipledger.sinks.outputs import WriteResult


@dataclass(frozen=True)
class JobResult:
    """A job's main DataFrame (``rows``), its written outputs keyed by name, and any metrics it collected."""

    rows: DataFrame
    outputs: dict[str, WriteResult]
    metrics: dict[str, float | None] = field(default_factory=dict)
