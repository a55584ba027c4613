-- json_valid lets trailing commas, NaN and Infinity pass, so those are looked for outside the strings.
SELECT DISTINCT *
FROM order_records
WHERE order_id IS NOT NULL
  AND (raw_data IS NULL OR (
      json_valid(raw_data)
      AND NOT regexp_matches(regexp_replace(raw_data, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
  ))
