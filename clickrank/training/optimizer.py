"""Update the training state in cycles, checkpointing each to a table in shared storage."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from clickrank.models.registry import Model
from clickrank.operators.samples import count_samples
from clickrank.plans.frames import union
from clickrank.plans.lineage import ScratchSpace
from clickrank.training import adam
from clickrank.training.cycles import BEFORE_FIRST, REPORTS, Cycles, PlannedCycles
from clickrank.training.examples import Shards
from clickrank.training.exchange import Combine, Totals, merge, run_workers
from clickrank.training.losses import Loss
from clickrank.training.networks import network_of
from clickrank.training.state import ROW_KEY, STATE_ROWS, TrainingState
from clickrank.training.tracking import Run
from clickrank.training.worker import Worker

# Every cycle is materialized, so its shuffle files can be removed without waiting for GC.
CYCLE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_PENDING_ROWS_SCHEMA = f"{STATE_ROWS}, due int, takers array<int>"
_BATCH_REPORT_SCHEMA = "member int, batch_no int, samples bigint, loss double, logits array<float>, labels array<int>"


@dataclass(frozen=True)
class CohortMember:
    """One model in a cohort, with its learning rate and tracking run."""

    model: Model
    lr: float
    run: Run


class Optimizer:
    """Trains a cohort with Adam over ``cycles``, logging each step's pre-update ``batch_loss``.

    The ``scratch`` directory stores the latest value of every parameter row and the reports of all
    cycles, so after an executor failure at most the current cycle is recomputed.
    """

    def __init__(
        self,
        members: Sequence[CohortMember],
        state: TrainingState,
        cycles: Cycles,
        scratch: ScratchSpace,
        loss: Loss,
    ) -> None:
        self.scratch = scratch
        self._cycles = cycles
        self._members = members
        self._loss = loss
        self._networks = [network_of(member.model) for member in members]
        self._rates = [member.lr for member in members]
        self._start = state
        self._step = state.step
        self._cycle = 0
        self._buckets: dict[int, list[str]] = defaultdict(list)
        if isinstance(cycles, PlannedCycles):
            routed_df = state.rows.join(
                cycles.onward(BEFORE_FIRST), list(ROW_KEY), "left"
            )
            self._pass_on(routed_df, BEFORE_FIRST)

    @property
    def state(self) -> TrainingState:
        """The state with the rows needed by the next cycle, or all rows after the last cycle."""
        rows = self._start.rows
        if self._buckets[self._cycle]:
            rows = self._due().drop("takers")
        return replace(self._start, rows=rows, step=self._step)

    def synchronous_step(self, num_samples: int | None = None) -> None:
        """Run one Adam step on the cycle's mean loss. Pass ``num_samples`` to avoid a count."""
        shards = self._cycles.shards_of(self._cycle)
        loss = self._loss
        learning_rates = self._rates
        step = self._step + 1
        num_samples = num_samples or count_samples(shards.rows)

        def sum_gradients(worker: Worker) -> pa.Table:
            return worker.sum_gradients(loss)

        def apply_gradient(
            member: int, values: np.ndarray, moments: np.ndarray, totals: Totals
        ) -> None:
            if num_samples:
                gradient = np.divide(
                    totals.value, num_samples, out=np.empty_like(values)
                )
                adam.update(
                    values,
                    adam.stacked(moments),
                    gradient,
                    step,
                    learning_rates[member],
                )

        results = run_workers(self._networks, shards, self._outgoing(), sum_gradients)
        self._finish_cycle(results, apply_gradient, keep_moments=lit(True))

    def local_steps(self, batch_size: int, summed_steps: float, is_last: bool) -> None:
        """Train on each shard independently, then apply :func:`combine_worker_updates` per row.

        The last training cycle drops the Adam moments, which make up two thirds of the state.
        """
        shards = self._cycles.shards_of(self._cycle)
        loss = self._loss
        learning_rates = self._rates
        step = self._step
        num_workers = shards.workers

        def train_shard(worker: Worker) -> pa.Table:
            return worker.take_steps(loss, batch_size, learning_rates, step, is_last)

        def apply_updates(
            member: int, values: np.ndarray, moments: np.ndarray, totals: Totals
        ) -> None:
            if totals.samples.any():
                values += combine_worker_updates(
                    totals.value, totals.square, summed_steps * learning_rates[member]
                )
                np.divide(
                    totals.moments,
                    totals.samples,
                    out=moments,
                    where=totals.samples > 0,
                )
                # Every worker resumes from this momentum, so scale it down to avoid overcounting.
                adam.stacked(moments)[0] /= num_workers

        worker_state = self._outgoing()
        results = run_workers(
            self._networks, shards, worker_state, train_shard, with_moments=True
        )
        keep_moments = lit(not is_last)
        if isinstance(self._cycles, PlannedCycles):
            # Every embedding row due in this cycle is sent to workers, which overwrite its moments.
            keep_moments &= ~col("tensor").isin(*self._networks[0].embeddings)
        self._finish_cycle(results, apply_updates, keep_moments)

    def reports(self) -> DataFrame:
        """Return the mean ``loss``, ``logits`` and ``labels`` of every training batch."""
        return self.scratch.read(_BATCH_REPORT_SCHEMA, *self._buckets[REPORTS])

    def evaluate(self, shards: Shards) -> DataFrame:
        """Evaluate ``shards`` after the last cycle, returning results like :meth:`reports`."""
        loss = self._loss
        return run_workers(
            self._networks, shards, self.state, lambda worker: worker.evaluate(loss)
        )

    def _opened(self) -> DataFrame:
        """Read the current cycle's bucket, including rows that are ``due`` in later cycles."""
        rows = self.scratch.read(_PENDING_ROWS_SCHEMA, *self._buckets[self._cycle])
        return rows.coalesce(max(self._start.tasks, self._cycles.shards.workers))

    def _due(self) -> DataFrame:
        return self._opened().filter(col("due") == self._cycle).drop("due")

    def _outgoing(self) -> TrainingState:
        """Return :attr:`state`, plus each row's target workers (``takers``) for planned cycles."""
        is_planned = isinstance(self._cycles, PlannedCycles)
        return replace(self.state, rows=self._due()) if is_planned else self.state

    def _finish_cycle(
        self, results: DataFrame, combine: Combine, keep_moments: Column
    ) -> None:
        state = self.state
        next_routes = self._cycles.onward(self._cycle)
        moments = when(keep_moments, col("moments"))
        state = replace(state, rows=state.rows.withColumn("moments", moments))
        merged_df = merge(
            state, results, combine, self._cycles.shards.workers, next_routes
        )
        partition_paths = self._pass_on(merged_df, self._cycle)
        if REPORTS in partition_paths:
            self._log_losses(
                self.scratch.read(_BATCH_REPORT_SCHEMA, partition_paths[REPORTS])
            )
        for path in self._buckets.pop(self._cycle):
            self.scratch.release(path)
        self._cycle += 1

    def _pass_on(self, rows: DataFrame, cycle: int) -> dict[int, str]:
        """Write a cycle's output and unused rows by bucket, and return the partition paths."""
        table_name = f"after-cycle-{cycle}"
        rows = self._cycles.with_due(rows, cycle, self._networks[0].embeddings)
        if isinstance(self._cycles, PlannedCycles) and cycle != BEFORE_FIRST:
            rows = union([rows, self._opened().filter(col("due") > cycle)])
        self.scratch.write(
            table_name, self._cycles.in_buckets(rows, cycle), partition_by=["opens"]
        )
        partition_paths = {
            int(part.removeprefix("opens=")): f"{table_name}/{part}"
            for part in self.scratch.parts(table_name)
        }
        for bucket, path in partition_paths.items():
            self._buckets[bucket].append(path)
        return partition_paths

    def _log_losses(self, reports: DataFrame) -> None:
        mean_loss = F.sum(col("loss") * col("samples")) / F.sum("samples")
        losses = sorted(reports.groupBy("batch_no", "member").agg(mean_loss).collect())
        for batch_no, member, loss in losses:
            self._members[member].run.log("batch_loss", self._step + batch_no, loss)
            if not math.isfinite(loss):
                raise FloatingPointError(
                    f"the loss is {loss} at step {self._step + batch_no}"
                )
        self._step += len(losses) // len(self._members)


def combine_worker_updates(
    update_sum: np.ndarray, mean_square_sum: np.ndarray, safe_size: float
) -> np.ndarray:
    """Combine worker updates into one per row, given their sum and their summed mean squares.

    Plain averaging would slow learning as workers are added. Instead, updates are summed to the
    extent that they are orthogonal and averaged to the extent that they are parallel (Maleki et al.,
    Scaling Distributed Training with Adaptive Summation, 2021). Up to a root mean square of
    ``safe_size``, even identical updates are summed, as if one worker had run the steps sequentially.
    """
    mean_square = np.mean(
        np.square(update_sum), axis=1, keepdims=True, dtype=np.float64
    )
    limit = np.maximum(mean_square_sum, safe_size * np.sqrt(mean_square))
    return update_sum * np.divide(
        limit, mean_square, out=np.ones_like(mean_square), where=limit < mean_square
    )
