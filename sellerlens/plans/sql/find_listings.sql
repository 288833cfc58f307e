-- Listings whose title contains 'Lamp', ignoring case.
SELECT id, ref_id, sku, which_channel, market_place, sub_source, is_parent, is_child, wrong_sku, price, title
FROM listings WHERE contains(lower(title), 'lamp')
