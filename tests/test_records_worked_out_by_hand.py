"""Order, marketing and support records: results worked out by hand on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from sellerlens.operators import inbox, marketing, order_records
from tests.test_order_costs_and_messages import table

MAY_2, MAY_3 = dt.datetime(2026, 5, 2, 9), dt.datetime(2026, 5, 3, 9)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_every_line_gets_its_orders_first_shipping_record(spark):
    lines = table(spark, "order_lines", *[dict(order_item_info=i, order_id=o, quantity=1) for i, o in [(1, "A"), (1, "A"), (2, "A"), (3, "B"), (4, None)]])
    ship = dict(kind="shipments", order_id="A")
    records = table(spark, "order_records", ship | dict(id=9, carrier_name="late copy"), ship | dict(id=2, carrier_name="Evri", customer_email="a@example.invalid"),
                    dict(id=1, kind="shopify_returns", order_id="B", carrier_name="no shipment"), dict(id=3, kind="shipments", carrier_name="no order"))
    got = rows(order_records.orders_with_shipping(lines, records), "order_item_info", "carrier_name", "customer_email")
    assert got == [(1, "Evri", "a@example.invalid"), (2, "Evri", "a@example.invalid"), (3, None, None), (4, None, None)]


def test_each_payment_event_counts_under_its_own_payout_states(spark):
    paid = {"charge": ("charge", {"paid", "in_transit"}), "refund": ("Payments::Refund", {"paid", "in_transit"}),
            "adjustment": (None, {"paid", "pending"}), "refund_failure": ("Payments::Refund", {"paid"})}
    events = []
    for kind, (origin, _) in paid.items():
        for place, state in enumerate(["paid", "in_transit", "pending", "failed"]):
            # Each event has a power of ten of its own, so the sums tell which events were counted.
            size = float(10 ** place)
            events.append(dict(kind="shopify_payments", order_id="A", currency="GBP", test=0, type=kind, source_type=origin, payout_status=state,
                               fee=size, amount=size if kind == "charge" else -size))
    real = events[0]
    events += [real | dict(test=1), real | dict(order_id=None), real | dict(type="payout"), real | dict(source_type="other"),
               real | dict(type="adjustment", amount=50.0), real | dict(currency="EUR", fee=0.3)]
    records = table(spark, "order_records", *[e | dict(id=i) for i, e in enumerate(events)])
    got = {r.ccy: r for r in order_records.shopify_expense(records).collect()}
    gbp = got["GBP"]
    assert (gbp.charge_fees, gbp.refunds, gbp.adjustments, gbp.failed_refunds, gbp.channel_expense) == (11, 11, 101, 1, 11 + 11 + 101 - 1)
    assert got["EUR"].channel_expense == Decimal("0.30") and set(got) == {"GBP", "EUR"}


def test_refunds_of_an_order_beside_its_value(spark):
    line = dict(source=3, order_id="A", order_total=20.25)
    lines = table(spark, "order_lines", line | dict(order_item_info=1), line | dict(order_item_info=1), line | dict(order_item_info=2), line | dict(order_item_info=3, source=1))
    back = dict(kind="shopify_returns", order_id="A", refund_currency="GBP")
    records = table(spark, "order_records", back | dict(id=1, refund_amount=5.1, date=MAY_3), back | dict(id=2, refund_amount=None, date=MAY_2), back | dict(id=3, order_id="B", refund_amount=1.0))
    columns = ["order_id", "refunds", "refunded", "last_refund", "order_value"]
    assert rows(order_records.refunds_per_order(lines, records), *columns) == [
        ("A", 2, Decimal("5.10"), MAY_3, Decimal("40.50")), ("B", 1, Decimal("1.00"), None, None)]
    assert [r[0] for r in rows(order_records.refunds_per_order(lines, records, at_least=2), *columns)] == ["A"]


def test_bullets_are_ordered_by_number_not_by_text(spark):
    listings = table(spark, "listings", dict(id=1, wrong_sku=0), dict(id=2, wrong_sku=1))
    order = {"ten": "10", "two": " 2", "none": None, "word": "last", " ": "1"}
    records = table(spark, "marketing_records", *[dict(id=i, kind="bullets", listing_id=1, points=p, view_order=o) for i, (p, o) in enumerate(order.items())],
                    dict(id=9, kind="bullets", listing_id=2, points="wrong", view_order="1"))
    assert rows(marketing.listing_bullets(listings, records), "position", "points") == [(1, "two"), (2, "ten"), (3, "none"), (4, "word")]


def test_automation_firings_by_actor_and_value(spark):
    fired = dict(kind="ad_actions", source=1, action_type="bid", status="done", perf_primary_clicks=3, perf_primary_spend=Decimal("1.50"))
    changes = [("0", "0.50", "0.75"), ("0", "1.00", "0.90"), ("0", "paused", "active"), ("41", "1", "2"), (None, "1", None)]
    records = table(spark, "marketing_records", *[fired | dict(id=i, applied_by=a, old_value=o, new_value=n) for i, (a, o, n) in enumerate(changes)])
    assert rows(marketing.automation_actions(records), "actor", "actions", "raised", "lowered", "value_change", "clicks", "spend") == [
        ("automatic", 3, 1, 1, Decimal("0.15"), 9, Decimal("4.50")), ("manual", 1, 1, 0, Decimal("1.00"), 3, Decimal("1.50")),
        ("unknown", 1, 0, 0, Decimal("0.00"), 3, Decimal("1.50"))]


def test_inbound_mail_leaves_out_the_shops_own_side(spark):
    note = dict(kind="ebay_messages", sub_source=7, ext_message_id=1, response_date=MAY_2)
    senders = {"m1": "buyer", "m2": "eBay", "m3": "7", "m4": "8"}
    ebay = table(spark, "support_records", dict(id=90, kind="stores", ss_source=2, sub_source=7), dict(id=91, kind="stores", ss_source=3, sub_source=8),
                 *[note | dict(id=i, message_id=m, sender_id=s) for i, (m, s) in enumerate(senders.items())], note | dict(id=20, message_id="m1", sender_id="buyer"),
                 note | dict(id=21, message_id="m5", sender_id="buyer", sub_source=8), note | dict(id=22, message_id="m6", sender_id="buyer", ext_message_id=None))
    assert rows(inbox.ebay_inbound_counts(ebay), "sub_source", "day", "messages") == [(7, MAY_2.date(), 2)]

    mail = dict(kind="shopify_messages", sub_source=3, receive_date=MAY_2, to_msg="Shop@example.invalid")
    people = [("buyer@example.invalid", "Ann"), (None, None), (" SHOP@example.invalid", "us"), (inbox.MAILERS[0].upper(), "robot"), ("x@example.invalid", f"{inbox.SUPPLIERS[0].title()} Ltd")]
    shopify = table(spark, "support_records", *[mail | dict(id=i, message_id=f"m{i}", from_msg=a, from_name=n) for i, (a, n) in enumerate(people)])
    assert rows(inbox.shopify_inbound_counts(shopify), "sub_source", "day", "messages") == [(3, MAY_2.date(), 2)]


def test_tags_count_each_message_once(spark):
    buyer = table(spark, "buyer_messages", dict(id=5, message_id="a", subject="first"), dict(id=6, message_id="a", subject="copy"), dict(id=7, message_id="b", subject="other"), dict(id=8))
    tag = dict(kind="tags", channel="amazon", tag_name="late")
    records = table(spark, "support_records", tag | dict(id=1, message_id="a", phrase="where is it"), tag | dict(id=2, message_id="a", tag_name="second tag"),
                    tag | dict(id=3, message_id="b", phrase="not here"), tag | dict(id=4, message_id="b", channel="ebay", tag_name="other channel"))
    assert rows(inbox.tag_breakdown(buyer, records), "source", "tag", "messages", "sample_row_id", "sample_subject", "sample_evidence") == [
        (1, "late", 2, 5, "first", "where is it")]


def test_phrases_and_app_log(spark):
    phrase = dict(kind="phrases", send_type=1, add_by=4, created_at=MAY_2)
    log = dict(kind="app_logs", date=MAY_2.date(), source=2, sub_source=7, action="open", user_id=4, data="Order A-1")
    records = table(spark, "support_records", dict(id=1, kind="staff", user_id=4, user_name="Kim"), dict(id=2, kind="stores", sub_source=7, ss_name="Shop"),
                    phrase | dict(id=3, phrase=" Where is it"), phrase | dict(id=4, phrase="where is it "), phrase | dict(id=5, phrase="refund", add_by=5), phrase | dict(id=6, phrase="  "),
                    phrase | dict(id=7, phrase="refund", send_type=2), log | dict(id=8), log | dict(id=9, user_id=5, data=None), log | dict(id=10, date=MAY_3.date(), sub_source=8))
    columns = ["send_type", "phrase", "user_name", "entries", "entries_of_type_that_day"]
    assert rows(inbox.phrase_report(records), *columns) == [(1, "refund", None, 1, 3), (1, "where is it", "Kim", 2, 3), (2, "refund", "Kim", 1, 1)]
    assert rows(inbox.phrase_report(records, send_type=2), *columns) == [(2, "refund", "Kim", 1, 1)]
    assert rows(inbox.activity_volume(records), "date", "source", "action", "actions", "users") == [(MAY_2.date(), 2, "open", 2, 2), (MAY_3.date(), 2, "open", 1, 1)]
    found = lambda **wanted: rows(inbox.search_activity(records, **wanted), "id", "store_name", "user_name")
    assert found() == [(10, None, "Kim"), (8, "Shop", "Kim"), (9, "Shop", None)]
    assert found(text="order a", end=MAY_3.date()) == found(user_id=4, store=7) == [(8, "Shop", "Kim")]
    assert found(start=MAY_3.date()) == [(10, None, "Kim")] and found(action="close") == []
