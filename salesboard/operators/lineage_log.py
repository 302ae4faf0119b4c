"""Recording run events of a job as rows of a lineage table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from salesboard.operators.lineage import COMPLETE, FAIL, START

PRODUCER = "salesboard"
NAMESPACE = "salesboard"
EVENT_DDL = ("event_type string, event_time string, run struct<run_id:string>, "
             "job struct<namespace:string,name:string>, producer string, inputs string, outputs string")


def _datasets(names: list[str]) -> str:
    items = ",".join('{"namespace":"%s","name":"%s"}' % (NAMESPACE, n) for n in names)
    return f"[{items}]"


class RunRecorder:
    """Appends ``START`` and ``COMPLETE``/``FAIL`` events of one job run.

    Emission can be disabled, and a failure to record never fails the job.
    """

    def __init__(self, spark: SparkSession, table: str | None, job: str,
                 inputs: list[str], outputs: list[str]):
        self.spark, self.table, self.job = spark, table, job
        self.inputs, self.outputs = inputs, outputs
        self.run_id = str(uuid.uuid4())

    def _emit(self, event_type: str, with_datasets: bool) -> None:
        if not self.table:
            return
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        row = (event_type, now, (self.run_id,), (NAMESPACE, self.job), PRODUCER,
               _datasets(self.inputs if with_datasets else []),
               _datasets(self.outputs if with_datasets else []))
        try:
            self.spark.createDataFrame([row], EVENT_DDL).coalesce(1).write.mode("append").parquet(self.table)
        except Exception:  # lineage is best effort by design
            pass

    def start(self) -> None:
        self._emit(START, True)

    def complete(self) -> None:
        self._emit(COMPLETE, True)

    def fail(self) -> None:
        self._emit(FAIL, False)
