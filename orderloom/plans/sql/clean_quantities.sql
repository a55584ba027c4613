SELECT run_id, seq, item_pos, qty, defaulted
FROM ${cleaned_items}
