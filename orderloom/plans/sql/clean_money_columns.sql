SELECT run_id, seq, item_pos, unit_price, item_total, unit_price IS NULL OR item_total IS NULL AS out_of_range
FROM ${cleaned_items}
