"""Streams end with the same tables as the batch jobs, also when stopped between two writes."""

import pytest
from pyspark.sql import functions as F

from larder import entrypoints as E
from larder.plans import staging as S
from larder.plans.staging import canonical_json
from larder.plans.vault import VAULT_TABLES
from larder.plans.warehouse import MARTS
from larder.sources.tables import read_inputs


def rows(df):
    return sorted(
        (r.object_id, r.p, r.object_type, r.sent_dttm)
        for r in df.select("object_id", canonical_json(F.col("payload")).alias("p"), "object_type", "sent_dttm").collect()
    )


def test_stream_with_a_crash_equals_batch_staging(spark, smallest):
    """At least ten micro-batches, most of which end within a day."""
    job = E._run_order_streams(spark, smallest, ("stage",), 80, on_written=E._Pause())
    assert job.store.rows("enriched_messages").select("batch_id").distinct().count() >= 10
    streamed = rows(job.current_staging())
    batch = rows(E.stage_orders(spark, smallest))
    assert streamed == batch
    assert len({r[0] for r in streamed}) == len(streamed)
    wanted = E.warehouse(spark, smallest).quarantine().select("seq", "reason")
    rejected = job.store.read("quarantine").select("seq", "reason").distinct()
    assert rejected.exceptAll(wanted).isEmpty() and wanted.exceptAll(rejected).isEmpty()


def test_message_source_delivers_every_row_once(spark, smallest):
    got = E.message_source(spark, smallest).select("seq", "value").collect()
    expected = E.read_table(spark, smallest, "order_messages").select("seq", "value").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)


def test_streamed_vault_and_marts_equal_the_batch_tables(spark, smallest):
    """Micro-batches cut days, so each of them loads a day again that the one before had begun."""
    job = E._run_order_streams(spark, smallest, ("stage", "load_vault", "refresh_marts"), 300)
    wanted = E.warehouse(spark, smallest)
    for table in VAULT_TABLES + MARTS:
        streamed = job.history.read(table)
        batch = wanted.table(table).select(*streamed.columns)
        assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty(), table
    assert sum("h_order" in c.tables for c in job.history.commits) >= 3
    assert job.store.read("closed_order_events").count() == wanted.closed_order_events().count()


def test_document_logs_are_resolved_once_for_all_micro_batches(spark, smallest, monkeypatch):
    calls, resolve = [], S.document_versions
    monkeypatch.setattr(S, "document_versions", lambda *logs: calls.append(logs) or resolve(*logs))
    job = E._run_order_streams(spark, smallest, ("stage",), 400)
    assert job.store.rows("quarantine").select("batch_id").distinct().count() >= 2
    assert len(calls) == 1


def test_versions_named_in_messages_are_all_that_these_need(spark, smallest):
    t = read_inputs(spark, smallest)
    messages = S.decode(S.assign_day_batches(t["order_messages"].where("seq % 9 = 0"))).drop("_v")
    versions = S.document_versions(t["user_docs"], t["restaurant_docs"])
    named = versions.named_in(messages)
    assert 0 < named.menus.count() < versions.menus.count()
    some, every = (S.assess_by_versions(messages, v) for v in (named, versions))
    assert some.exceptAll(every).isEmpty() and every.exceptAll(some).isEmpty()
