"""Replay previously landed responses through a streaming job, one chunk at a time."""

from __future__ import annotations

from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.files import SharedPath
from tillhouse.sources.folders import land_responses, stream_responses
from tillhouse.sources.scratch import scratch_path
from tillhouse.streaming.runner import Job, run_until
from tillhouse.tables import Table

DEFAULT_CYCLES = 3


class Backlog:
    """Responses range-partitioned by one column into consecutive chunks, one per replay cycle."""

    def __init__(
        self,
        responses: DataFrame,
        table: Table,
        order: str,
        cycles: int = DEFAULT_CYCLES,
    ):
        if cycles < 1:
            raise ValueError(f"a backlog needs at least one cycle, got {cycles}")
        self.cycles = cycles
        self._responses = responses
        self._table = table
        self._order = order
        self._folder = scratch_path(responses.sparkSession, "backlog")
        SharedPath(responses.sparkSession, self._folder).make_folder()
        percentiles = [cycle / cycles for cycle in range(cycles)]
        lower_bounds = F.percentile_approx(order, percentiles, 100).cast(
            "array<string>"
        )
        self._starts = responses.agg(lower_bounds).first()[0] or [None] * cycles

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the chunks written to the landing folder."""
        return stream_responses(self._responses.sparkSession, self._folder, self._table)

    def land(self, cycle: int) -> None:
        """Write the chunk for the zero-based ``cycle`` to the stream's landing folder."""
        chunk = self._responses
        data_type = self._table.columns[self._order]
        if cycle > 0:
            chunk = chunk.filter(
                F.col(self._order) >= F.lit(self._starts[cycle]).cast(data_type)
            )
        if cycle < self.cycles - 1:
            chunk = chunk.filter(
                F.col(self._order) < F.lit(self._starts[cycle + 1]).cast(data_type)
            )
        land_responses(chunk, self._folder)


def replay(start_job: Callable[..., Job], *backlogs: Backlog) -> None:
    """Write each chunk in turn and run the job until it has processed all available data.

    ``start_job`` receives one stream per backlog. The backlogs must have the same number of
    cycles. The job terminates after each cycle and resumes from its checkpoint in the next.
    """
    (cycles,) = {backlog.cycles for backlog in backlogs}
    for cycle in range(cycles):
        for backlog in backlogs:
            backlog.land(cycle)
        run_until(Event(), start_job(*[backlog.stream() for backlog in backlogs]))
