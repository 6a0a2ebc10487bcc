"""Streaming jobs fed in rounds and restarted from their checkpoints each round."""

from __future__ import annotations

import datetime as dt
import os
from vellum.streaming.loading import load_queue

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def _land(spark, rows, schema, landing, rounds):
    """Append the rows to ``landing`` in ``rounds`` files, in list order; yield after each."""
    size = (len(rows) + rounds - 1) // rounds
    for r in range(rounds):
        part = rows[r * size:(r + 1) * size]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        yield r


UPDATE_SCHEMA = ("task_id string, job_id string, time_started timestamp, time_completed timestamp, "
                 "offset int, limit int, failed_attempts int, last_failure_message string, "
                 "objects_extracted int, received_at timestamp")


def _made_up_updates():
    """Status messages for three jobs: repeats, late starts after completion, failures."""
    rows = []
    for t in range(40):
        job = "big" if t < 30 else ("small" if t < 38 else "failing")
        start = T0 + dt.timedelta(seconds=t)
        rows.append((f"t{t}", job, start, None, t * 10, 10, 0, None, 0, start))
        if job == "failing" and t == 39:
            rows.append((f"t{t}", job, start, None, t * 10, 10, 1, "Read timed out", 0,
                         start + dt.timedelta(minutes=1)))
        elif t % 4 != 3:
            done = (f"t{t}", job, start, start + dt.timedelta(minutes=2), t * 10, 10, 0, None, 10,
                    start + dt.timedelta(minutes=2))
            rows += [done, done]
            if t % 7 == 0:
                rows.append((f"t{t}", job, start, None, t * 10, 10, 0, None, 0,
                             start + dt.timedelta(minutes=3)))
    # A late start reopens the task that holds the small job's latest completion,
    # and a task moves to another job by its newest message.
    t37 = T0 + dt.timedelta(seconds=37)
    rows.append(("t37", "small", t37, None, 370, 10, 0, None, 0, T0 + dt.timedelta(minutes=10)))
    t35 = T0 + dt.timedelta(seconds=35)
    rows.append(("t35", "failing", t35, None, 350, 10, 2, "Moved", 0,
                 T0 + dt.timedelta(minutes=11)))
    return sorted(rows, key=lambda r: r[-1])


MESSAGE_SCHEMA = "delivery_id string, job_id string, body string, received_at timestamp"


def test_queue_load_is_exactly_once_across_restarts(spark, tmp_path):
    # Made-up queue: every good body is delivered twice, in different rounds.
    bodies = [f'{{"id": {i}, "first_name": "n{i}"}}' for i in range(20)]
    bodies += ['{"id": "x"}', "not json"]
    rows = []
    for k, body in enumerate(bodies + bodies[:10]):
        rows.append((f"d{k}", "emp-job", body, T0 + dt.timedelta(seconds=k)))
    rows.append(("d-pay", "pay-job", '{"id": 1, "employee_id": 1, "amount": 10}',
                 T0 + dt.timedelta(hours=1)))
    jobs = spark.createDataFrame([("emp-job", "Employees", "relational"),
                                  ("pay-job", "PayChecks", "relational")],
                                 "job_id string, collection string, source_type string")
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    loader = None
    for _ in _land(spark, rows, MESSAGE_SCHEMA, landing, 3):
        loader = load_queue(spark.readStream.schema(MESSAGE_SCHEMA).parquet(landing), jobs, target)
    employees = loader.table("Employees").collect()
    assert sorted(r["id"] for r in employees) == list(range(20))
    assert [tuple(r)[:2] for r in loader.table("PayChecks").select("job_id", "id").collect()] \
        == [("pay-job", 1)]
    assert loader.quarantine("Employees").count() == 2
