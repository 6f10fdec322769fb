-- Every non-empty line after a header, with its unquoted fields; no fields if its quoting is broken.
SELECT *,
    CASE WHEN regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN
        list_transform(
            regexp_extract_all(line || ',', '(?:"(?:[^"]|"")*"|[^",]*),'),
            lambda f: nullif(if(f[1] = '"', replace(f[2:-3], '""', '"'), rtrim(f, ',')), ''))
    END AS fields
FROM csv_lines
WHERE line_no > 1 AND line <> ''
