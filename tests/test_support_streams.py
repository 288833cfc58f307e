"""Support streams give the batch result whatever the order of arrival, and across restarts."""

import datetime as dt
import os

import pytest

from sellerlens.plans import reference_sql, streams
from sellerlens.sources import storage
from sellerlens.streaming import sessions
from tests.compare import compare, duck
from tests.conftest import data_root
from tests.test_ad_history import table
from tests.test_streams import release, staged


@pytest.mark.parametrize("order", ["receive_date DESC, id", "hash(id)"])
def test_alerts_do_not_depend_on_arrival(spark, scratch, order):
    _, folder, parts = staged(scratch, "support_records", order, 4)
    root, run = os.path.join(scratch, "tables"), os.path.join(scratch, "run")
    release(parts[:2], folder)
    streams.overdue_replies(spark, root, run_path=run, max_files_per_trigger=1)
    commits = len(storage.list_names(spark, f"{run}/table/_commits"))
    streams.overdue_replies(spark, root, run_path=run)
    # A restart without new files raises nothing again.
    assert len(storage.list_names(spark, f"{run}/table/_commits")) == commits
    release(parts[2:], folder)
    compare(streams.overdue_replies(spark, root, run_path=run), duck(os.path.join(data_root(), "odd")), reference_sql("overdue_replies"))


def test_sessions_do_not_depend_on_arrival(spark, scratch):
    _, records, r_parts = staged(scratch, "support_records", "receive_date DESC, id DESC", 3)
    _, messages, m_parts = staged(scratch, "buyer_messages", "id DESC", 3)
    root, run = os.path.join(scratch, "tables"), os.path.join(scratch, "run")
    release(r_parts[:1], records)
    release(m_parts[:1], messages)
    streams.support_sessions(spark, root, run_path=run)
    release(r_parts[1:], records)
    release(m_parts[1:], messages)
    got = streams.support_sessions(spark, root, run_path=run, max_files_per_trigger=1)
    compare(got, duck(os.path.join(data_root(), "odd")), reference_sql("support_sessions"))


def test_late_messages_join_their_session_and_are_reported(spark, scratch):
    # Mails made up for the test; the third arrives last and joins the first two sessions.
    mail = lambda id_, day, sender=" Ann@shop.example.invalid": {"id": id_, "message_id": f"m{id_}", "from_msg": sender, "date": dt.datetime(2026, 6, day)}
    sink = sessions.SessionSink(scratch, 72, sessions.NO_CUSTOMERS)
    nothing = table(spark, "support_records", [])
    for batch, mails in enumerate([[mail(1, 1), mail(2, 5), mail(3, 20)], [mail(4, 3), mail(5, 23, "ann@shop.example.invalid")]]):
        sink(sessions.contact_messages(table(spark, "buyer_messages", mails), nothing), batch)
    got = sorted((r.customer, r.first_at.day, r.last_at.day, r.messages) for r in sink.read(spark).collect())
    assert got == [("ann@shop.example.invalid", 1, 5, 3), ("ann@shop.example.invalid", 20, 20, 1), ("ann@shop.example.invalid", 23, 23, 1)]
    assert [tuple(r) for r in sessions.late_messages(spark, scratch).select("batch", "source", "late").collect()] == [(1, 1, 1)]
