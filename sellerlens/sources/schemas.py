"""Declared schemas of the raw tables the reporting jobs receive.

Each entry maps a table name to its columns and Spark SQL types. Readers
check that every declared column is present with its declared type; extra
columns are tolerated so that upstream additions do not break a job.
"""

from __future__ import annotations

import re


def _parse(spec: str) -> list[tuple[str, str]]:
    """``"a bigint, b decimal(18,2)"`` -> ``[("a", "bigint"), ("b", "decimal(18,2)")]``."""
    parts = re.split(r",\s*(?![^()]*\))", spec)
    return [tuple(p.split()) for p in parts]


SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "order_lines": _parse(
        "order_item_info bigint, order_id string, item_id string, asin string, product_id string, "
        "sku string, item_price decimal(18,2), quantity bigint, order_status string, "
        "order_date timestamp_ntz, order_total double, order_sub_source bigint, ss_name string, "
        "source bigint, source_name string, market_place string, fba_sales boolean, "
        "category_id bigint, category_name string, user_id bigint, user_name string, "
        "synced_at timestamp_ntz"),
    "amazon_returns": _parse(
        "id bigint, request_date date, order_id string, asin string, item_id bigint, "
        "fulfilment string, reason string, comments string, qty bigint, sku string, "
        "refunded_amount double, currency string, label_cost double, category string, "
        "status string, sub_source bigint, market_place string, sub_source_name string"),
    "ebay_returns": _parse(
        "id bigint, res_his_order double, request_date timestamp_ntz, order_id string, "
        "item_id bigint, reason string, return_qty double, comments string, "
        "seller_refund_amount double, seller_currency string, buyer_refund_amount double, "
        "buyer_currency string, sub_source bigint, market_place_code string, market_place string, "
        "sub_source_name string, status string, carrier string"),
    "listings": _parse(
        "id bigint, ref_id string, sku string, mapped_sku string, which_channel int, "
        "which_channel_name string, market_place string, sub_source bigint, sub_source_name string, "
        "fulfilment string, quantity bigint, list_qty double, wrong_sku bigint, is_parent bigint, "
        "is_child bigint, is_offer bigint, price double, currency string, title string, "
        "product_description string, product_type string, shopify_handle string, "
        "price_per_order decimal(18,2), main_image_url string, status string"),
    "stock_levels": _parse(
        "id bigint, sku string, stock bigint, location string, updated_at timestamp_ntz"),
    "amazon_charges": _parse(
        "id bigint, date date, order_id string, seller_sku string, event string, item_id bigint, "
        "charge_type string, amount double, currency string, sub_source bigint, "
        "market_place_name string"),
    "ebay_fees": _parse(
        "id bigint, transaction_date date, transaction_id string, order_id string, item_id bigint, "
        "order_sub_source bigint, transaction_type string, transaction_amount double, "
        "transaction_currency string, fee double, fee_currency string, booking_entry string, "
        "transaction_status string, fee_type string, order_status string"),
    "traffic_daily": _parse(
        "id bigint, date date, ref_id string, which_channel int, sub_source bigint, "
        "sub_source_name string, market_place string, impression bigint, click bigint, "
        "conversion decimal(18,2), category_id bigint, category_name string, user_name string"),
    "ad_entities": _parse(
        "ppc_etl_id bigint, snapshot_date date, source int, source_name string, marketplace_id int, "
        "market_place string, sub_source_id int, ss_name string, parent_id string, child_id string, "
        "record_main_type string, record_subtype string, record_name string, record_status string, "
        "bidding_strategy string, bid decimal(5,2)"),
    "ad_daily": _parse(
        "performance_data_id bigint, date date, source int, source_name string, marketplace_id int, "
        "marketplace string, sub_source_id int, ss_name string, ref_id string, sku string, "
        "record_type string, record_id string, parent_id string, child_id string, "
        "impressions bigint, clicks bigint, sales decimal(10,2), orders decimal(10,2), "
        "spend decimal(10,2), category_name string, user_name string"),
    "search_term_daily": _parse(
        "id bigint, source int, sub_source_id int, marketplace_id int, date date, type string, "
        "campaign_id string, ad_group_id string, keyword_id string, term string, match_type string, "
        "keyword_text string, impressions bigint, clicks bigint, spend decimal(10,2), "
        "sales decimal(10,2), orders bigint"),
    "buyer_messages": _parse(
        "id bigint, message_id string, sub_source bigint, ss_name string, from_msg string, "
        "from_name string, subject string, date timestamp_ntz, body_preview string, "
        "order_id string, asin string, message_content string, message_type string, "
        "extraction_method string, is_resolved bigint, no_reply bigint, root_cause string"),
    "gates": _parse(
        "id bigint, asin string, market_place string, sub_source bigint, start_date date, end_date date, "
        "listing_status string, inventory_units bigint, total_query_impression_count bigint, "
        "impression bigint, click bigint, conversion bigint, current_session bigint, "
        "previous_session bigint, current_bsr bigint, previous_bsr bigint, return_count bigint, "
        "unit_sold bigint, results string, user_name string, category_name string"),
    # The next three hold records of several kinds, told apart by ``kind``; columns a kind lacks are null.
    "order_records": _parse(
        "id bigint, kind string, order_id string, customer_first_name string, customer_last_name string, "
        "customer_email string, carrier_name string, carrier_charge double, carrier_charge_currency string, "
        "tracking_number string, shipment_status string, shipping_city string, shipping_country string, "
        "type string, payout_status string, currency string, amount double, fee double, sub_source bigint, "
        "source_type string, processed_at timestamp_ntz, test bigint, date timestamp_ntz, "
        "refund_amount double, refund_currency string"),
    "marketing_records": _parse(
        "id bigint, kind string, listing_id bigint, points string, view_order string, merchant_id bigint, "
        "customer_id bigint, customer_name string, is_active bigint, product_id string, title string, "
        "availability string, brand string, product_category string, item_group_id bigint, "
        "price decimal(10,2), currency string, source int, sub_source_id int, marketplace_id int, parent_id string, child_id string, record_id string, record_type string, "
        "action_type string, old_value string, "
        "new_value string, rule_triggered string, applied_by string, perf_primary_impressions bigint, "
        "perf_primary_clicks bigint, perf_primary_spend decimal(10,2), perf_primary_sales decimal(10,2), "
        "perf_primary_orders bigint, status string, action_datetime timestamp_ntz"),
    "support_records": _parse(
        "id bigint, kind string, message_id string, ext_message_id bigint, sender_id string, "
        "sub_source bigint, ss_name string, subject string, folder_id bigint, reply_status bigint, "
        "no_reply bigint, item_id string, receiver_id string, root_cause string, receive_date timestamp_ntz, response_date timestamp_ntz, "
        "message_content string, from_msg string, from_name string, to_msg string, attachments string, "
        "is_resolved bigint, ss_source bigint, user_id bigint, user_name string, phrase string, "
        "send_type bigint, add_by bigint, created_at timestamp_ntz, date date, source bigint, "
        "action string, data string, tag_name string, channel string"),
}
