"""Checkpoint each training round so that an interrupted run can resume."""

import hashlib
import json
from collections.abc import Callable, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cutline.operators.training import train_rounds
from cutline.passes.cache import CachedSamples
from cutline.passes.candidates import Candidate
from cutline.passes.descent import HISTORY_SCHEMA
from cutline.settings import Schedule
from cutline.sources.files import SharedPath
from cutline.sources.ledger import CheckpointLog
from cutline.sources.text import fingerprint_files

# A checkpoint also records each model's lowest error so far and the skipped malformed line count.
_ROUND_SCHEMA = pa.schema(
    [*HISTORY_SCHEMA, ("best_mse", pa.float64()), ("skipped", pa.int64())]
)


class RunCheckpoint:
    """Checkpoints for one run. Each round is written atomically for all of its models.

    A run is identified by ``run_args`` and by the names, sizes and modification times of the files
    in ``folders``. A job started with the same arguments and files resumes that run. Any change
    starts a new one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: str | Sequence[str],
        weight_folder: str,
        *run_args,
    ):
        run_key = json.dumps(
            [fingerprint_files(spark, folders), *run_args], default=repr
        )
        run_folder = (
            f"{weight_folder}/runs/{hashlib.sha256(run_key.encode()).hexdigest()[:16]}"
        )
        self._rounds = CheckpointLog(spark, run_folder, _ROUND_SCHEMA)
        self._closed = SharedPath(spark, run_folder) / "_closed"

    def last_round(self) -> list[dict]:
        """Return the history rows of the latest checkpointed round, if any."""
        names = self._rounds.names()
        return self._rounds.get(names[-1]).to_pylist() if names else []

    def finished(self) -> bool:
        """Return whether every model has converged or reached the round limit."""
        rows = self.last_round()
        return bool(rows) and all(row["finished"] for row in rows)

    def history(self) -> DataFrame:
        """Return the history of all checkpointed rounds, with ``best_mse`` and ``skipped``."""
        return self._rounds.read()

    def advance(
        self,
        cache: CachedSamples,
        init_candidates: Callable[[], Sequence[Candidate]],
        schedule: Schedule,
        max_new_rounds: int | None = None,
        after_round: Callable[[list[dict]], None] = lambda rows: None,
    ) -> None:
        """Run and checkpoint the remaining rounds, up to ``max_new_rounds`` if given.

        ``init_candidates`` is called only if no checkpoint exists. ``after_round`` receives each
        round's rows after they are saved. On resume, it first receives the last saved round,
        because the previous attempt may have stopped just before the callback. Once the callback
        has handled the final round, the run is closed and further calls are no-ops.
        """
        if self._closed.exists():
            return
        last_rows = self.last_round()
        if last_rows:
            after_round(last_rows)
        first_round = last_rows[0]["round_no"] + 1 if last_rows else 1
        candidates = (
            _get_unfinished_candidates(last_rows) if last_rows else init_candidates()
        )
        if candidates:
            with cache:
                rounds = train_rounds(cache, candidates, schedule, first_round)
                for history in islice(rounds, max_new_rounds):
                    last_rows = self._store(
                        history.to_pylist(), last_rows, cache.skipped
                    )
                    after_round(last_rows)
        if self.finished():
            self._closed.write_bytes(b"")

    def _store(
        self, rows: list[dict], previous_rows: list[dict], n_skipped: int
    ) -> list[dict]:
        best_mse_by_model = {row["model_id"]: row["best_mse"] for row in previous_rows}
        for row in rows:
            row["best_mse"] = min(
                best_mse_by_model.get(row["model_id"], row["mse"]), row["mse"]
            )
            row["skipped"] = n_skipped
        self._rounds.put(
            f"round-{rows[0]['round_no']:09d}",
            pa.Table.from_pylist(rows, _ROUND_SCHEMA),
        )
        return rows


def _get_unfinished_candidates(rows: list[dict]) -> list[Candidate]:
    unfinished_rows = (row for row in rows if not row["finished"])
    return [
        Candidate(row["model_id"], row["weights"], row["cutoff"])
        for row in unfinished_rows
    ]
