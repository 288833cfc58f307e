"""Carrier charges, shopping feeds, and decoded messages on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from sellerlens.operators import inbox, marketing, order_records
from sellerlens.sources import declared_ddl

DAY = dt.datetime(2026, 5, 2)


def table(spark, name, *rows):
    columns = [c.split()[0].strip("`") for c in declared_ddl(name).split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], declared_ddl(name))


def test_a_charge_counts_once_for_an_order_of_two_lines(spark):
    line = dict(order_id="A", source=2, order_status="Completed", order_date=DAY, order_total=10.0, market_place="EBAY_GB")
    lines = table(spark, "order_lines", line | {"order_item_info": 1}, line | {"order_item_info": 2}, line | {"order_item_info": 2})
    ship = dict(kind="shipments", order_id="A", carrier_name="Evri", carrier_charge_currency="GBP")
    records = table(spark, "order_records", ship | {"id": 1, "carrier_charge": 3.5}, ship | {"id": 2, "carrier_charge": 9.0})
    fees = table(spark, "ebay_fees", dict(order_id="A", transaction_type="SALE", fee=1.25, fee_currency="GBP"))
    charges = table(spark, "amazon_charges")
    assert [tuple(r) for r in order_records.carrier_cost(lines, records).collect()] == [("Evri", "GBP", 1, Decimal("3.50"))]
    r = order_records.landed_margin(lines, charges, fees, records).first()
    assert (r.revenue, r.carrier_cost, r.platform_fees, r.net_margin, r.mixed) == (20, Decimal("3.50"), Decimal("1.25"), Decimal("15.25"), False)
    euros = table(spark, "ebay_fees", dict(order_id="A", transaction_type="SALE", fee=1.25, fee_currency="EUR"))
    m = order_records.monthly_profit(lines, charges, euros, records).first()
    assert (m.month, m.orders, m.mixed_orders, m.revenue) == (dt.date(2026, 5, 1), 0, 1, 0)


def test_a_product_in_two_feeds_counts_once(spark):
    ad = dict(date=DAY.date(), source=3, record_type="product", record_id="shop_gb_1", impressions=10, clicks=2, spend=Decimal(1), sales=Decimal(4), orders=Decimal(1))
    feed = dict(kind="feed_products", product_id="shop_GB_1", item_group_id=7)
    records = table(spark, "marketing_records", feed | {"id": 1, "merchant_id": 1, "title": "closed"}, feed | {"id": 2, "merchant_id": 2, "title": "a"},
                    feed | {"id": 3, "merchant_id": 2, "title": "b"}, dict(id=4, kind="merchants", merchant_id=1, is_active=0), dict(id=5, kind="merchants", merchant_id=2, is_active=1))
    ads = table(spark, "ad_daily", ad, ad | {"record_id": "not_in_feed"})
    assert [(r.title, r.impressions, r.roas) for r in marketing.shopping_performance(ads, records).collect()] == [("a", 10, 4)]
    assert [(r.product_group, r.products) for r in marketing.shopping_performance(ads, records, by_group=True).collect()] == [("7", 1)]


def test_reports_without_a_window_cover_all_dates(spark):
    line = dict(source=3, order_status="Completed", order_total=10.0)
    days = {"A": dt.datetime(2019, 1, 5), "B": DAY, "C": dt.datetime(2031, 12, 31), "D": None}
    lines = table(spark, "order_lines", *[line | dict(order_id=o, order_item_info=i, order_date=d) for i, (o, d) in enumerate(days.items())])
    ship = dict(kind="shipments", carrier_name="Evri", carrier_charge_currency="GBP", carrier_charge=2.0)
    records = table(spark, "order_records", *[ship | dict(order_id=o, id=i) for i, o in enumerate(days)])
    no_charges, no_fees = table(spark, "amazon_charges"), table(spark, "ebay_fees")
    assert order_records.carrier_cost(lines, records).first().orders == 4
    assert order_records.carrier_cost(lines, records, dt.date(2026, 5, 1), dt.date(2026, 6, 1)).first().orders == 1
    assert {r.order_id for r in order_records.landed_margin(lines, no_charges, no_fees, records).collect()} == set(days)
    assert {r.order_id for r in order_records.shopify_net_profit(lines, records).collect()} == set(days)
    ad = dict(source=3, record_type="product", record_id="p", impressions=10, clicks=2, spend=Decimal(1), sales=Decimal(4), orders=Decimal(1))
    ads = table(spark, "ad_daily", ad | {"date": dt.date(2019, 1, 5)}, ad | {"date": DAY.date()})
    feed = table(spark, "marketing_records", dict(kind="feed_products", product_id="p", id=1, merchant_id=1), dict(id=2, kind="merchants", merchant_id=1, is_active=1))
    assert marketing.shopping_performance(ads, feed).first().impressions == 20


def test_only_json_strings_are_decoded(spark):
    texts = {r'"café \"now\""': 'café "now"', '"open end': '"open end', 'It says "new"': 'It says "new"', "12": "12", '"a", "b"': '"a", "b"', "": "", None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", inbox.decoded("t").alias("plain")).collect()
    assert {r.t: r.plain for r in rows} == texts


def test_a_confirmation_counts_for_its_own_channel(spark):
    mail = dict(message_id="m", root_cause="Late delivery")
    buyer = table(spark, "buyer_messages", mail | {"id": 5}, mail | {"id": 6})
    log = dict(kind="app_logs", action="root_cause_confirmed", date=DAY.date())
    records = table(spark, "support_records", mail | {"kind": "shopify_messages", "id": 5}, log | {"source": 1, "data": '{"message_row_id": "5"}'},
                    log | {"source": 1, "data": '{"message_row_id": 6'})
    found = {(r.source, r.row_id): r.root_cause for r in inbox.confirmed_root_causes(buyer, records).collect()}
    assert found == {(1, 5): "Late delivery", (1, 6): inbox.UNCONFIRMED, (3, 5): inbox.UNCONFIRMED}
