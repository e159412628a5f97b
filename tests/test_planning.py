"""Fields of messages, suggestions, forecasts and alerts, against plain recounts."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest

from larder import entrypoints as E


def test_alerts_are_the_same_for_any_micro_batches(spark, smallest):
    """Once in small micro-batches with a crash between two writes, once in a single one."""
    patience, final = dt.timedelta(hours=2), ("CLOSED", "CANCELLED")
    per_order = defaultdict(list)
    for r in E.warehouse(spark, smallest).accepted.select("object_id", "kafka_ts", "seq", "final_status").collect():
        per_order[r.object_id].append(tuple(r)[1:])
    clock = E.read_table(spark, smallest, "order_messages").agg({"kafka_ts": "max"}).first()[0]
    wanted = set()
    for heard in per_order.values():
        heard.sort()
        for (at, seq, status), after in zip(heard, [h[0] for h in heard[1:]] + [clock]):
            if status in final:
                break
            if after - at > patience:
                wanted.add((seq, at, at + patience))
    pause = E._Pause()
    crash = lambda batch_id, table: pause(batch_id, table, at=(2, "waiting"))
    for alerts in (E.stalled_orders(spark, smallest, max_per_batch=120, on_written=crash), E.stalled_orders(spark, smallest)):
        got = [(r.seq, r.last_heard, r.alert_at) for r in alerts.collect()]
        assert len(got) == len(set(got)) and set(got) == wanted
    assert pause.done and wanted
