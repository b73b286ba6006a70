-- uses: item_values
SELECT folder, item, name,
    'x-archive-meta'
        || CASE WHEN count(*) OVER (PARTITION BY folder, item, name) > 1
            THEN printf('%02d', position) ELSE '' END
        || '-' || replace(name, '_', '--') AS header,
    CASE WHEN regexp_matches(value, '[\x00-\x1f]') THEN
        'uri(' || array_to_string(list_transform(
            regexp_extract_all(replace(value, chr(11), chr(10)), '(?s).'),
            lambda letter: CASE WHEN regexp_matches(letter, '\w') THEN letter
                ELSE regexp_replace(lower(hex(letter)), '(..)', '%\1', 'g') END), '') || ')'
        ELSE value END AS value
FROM item_values
