WITH shown AS (
    SELECT DISTINCT run_id, seq, item_pos, order_uuid, order_id, seen_at,
           regexp_replace(coalesce(COLUMNS('_text'), ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g')
    FROM (
        SELECT * REPLACE (
            translate(price_text, '$$,', '') AS price_text, translate(total_text, '$$,', '') AS total_text
        )
        FROM item_sightings
    )
)
SELECT run_id, seq, item_pos, order_uuid, order_id, seen_at,
       name_text AS product_name,
       regexp_replace(replace(nullif(brand_text, ''), 'by ', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g')
           AS brand,
       category_text AS category,
       nullif(weight_text, '') AS weight,
       TRY_CAST(if(regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), price_text, '0')
                AS DECIMAL(10, 2)) AS unit_price,
       TRY_CAST(if(regexp_full_match(total_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), total_text, '0')
                AS DECIMAL(10, 2)) AS item_total,
       NOT regexp_full_match(qty_text, '[+-]?0*[1-9]\d*') AS defaulted,
       if(defaulted, 1, TRY_CAST(qty_text AS INTEGER)) AS qty,
       product_name <> '' AND unit_price IS NOT NULL AND item_total IS NOT NULL AND qty IS NOT NULL AS is_usable
FROM shown
