"""The stored table of listing days on rows made up for the tests."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from sellerlens.plans.listing_days import DAYS, refresh_listing_days
from tests.test_order_costs_and_messages import table

MAY, JUNE = dt.date(2026, 5, 3), dt.date(2026, 6, 3)


def sources(spark, **rows):
    return SimpleNamespace(**{name: table(spark, name, *rows.get(name, [])) for name in DAYS})


def line(number, day, **other):
    return dict(order_item_info=number, order_id="A", order_status="Completed", source=2, order_sub_source=7, market_place="EBAY_GB",
                item_id="55", quantity=2, order_total=10.5, order_date=dt.datetime.combine(day, dt.time(23, 59))) | other


def test_sources_meet_on_a_day_without_changing_each_other(spark, scratch):
    seen = dict(date=MAY, which_channel=2, sub_source=7, market_place="EBAY_GB", ref_id="55", click=1)
    ad = dict(date=MAY, source=2, sub_source_id=7, marketplace="EBAY_GB", ref_id="55", record_type="ad", spend=Decimal("1.25"), sales=None)
    back = dict(request_date=dt.datetime(2026, 5, 3, 8), sub_source=7, market_place_code="EBAY_GB", item_id=55, res_his_order=0.0)
    rows = sources(
        spark, order_lines=[line(1, MAY), line(1, MAY), line(2, MAY, order_total=None), line(3, MAY, order_status="completed"), line(4, MAY, item_id=None)],
        traffic_daily=[seen | dict(id=9, impression=500), seen | dict(id=8, impression=40)],
        ad_daily=[ad, ad, ad | dict(ref_id="0"), ad | dict(record_type="campaign")],
        ebay_returns=[back | dict(id=1), back | dict(id=2), back | dict(id=3, res_his_order=1.0)],
        amazon_returns=[dict(id=1, request_date=MAY, asin="B1")])
    got = {r.ref_id: tuple(r)[:4] + tuple(r)[5:] for r in refresh_listing_days(spark, rows, f"{scratch}/t").collect()}
    assert got == {"55": (MAY, 2, 7, "EBAY_GB", 1, 4, 10.5, 40, 1, Decimal("2.50"), 0, 2), "B1": (MAY, 1, None, None, 0, 0, 0.0, 0, 0, 0, 0, 1)}


def test_late_lines_correct_their_month_and_reruns_double_nothing(spark, scratch):
    path, units = f"{scratch}/t", lambda t: {r.day: r.units for r in t.collect()}
    first = sources(spark, order_lines=[line(1, MAY), line(2, JUNE)])
    assert units(refresh_listing_days(spark, first, path)) == {MAY: 2, JUNE: 2}
    late = sources(spark, order_lines=[line(1, MAY), line(2, JUNE), line(3, MAY), line(4, JUNE)])
    for _ in range(2):
        assert units(refresh_listing_days(spark, late, path, [MAY])) == {MAY: 4, JUNE: 2}
    assert units(refresh_listing_days(spark, sources(spark), path, [MAY])) == {JUNE: 2}
    assert units(refresh_listing_days(spark, sources(spark), path)) == {}
