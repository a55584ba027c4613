SELECT run_id, seq, item_pos, product_name, brand, category, weight
FROM ${cleaned_items}
WHERE product_name <> ''
