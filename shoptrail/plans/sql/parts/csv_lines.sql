-- The CSV lines with their fields, quotes removed, and what kind of line each is.
SELECT *, is_well_formed AND list_sort(fields) = ['action', 'category', 'item_id', 'timestamp', 'user_id'] AS is_header
FROM (
    SELECT *,
        regexp_full_match(line, '[ \t]*') AS is_blank,
        regexp_full_match(line, '("[^"]*"|[^",]*)(,("[^"]*"|[^",]*)){4}') AS is_well_formed,
        [trim(field, '"') FOR field IN regexp_extract_all(line || ',', '("[^"]*"?|[^,]*),', 1)] AS fields
    FROM behavior_lines
)
