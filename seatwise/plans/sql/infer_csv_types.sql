-- The narrowest type of each column of each file.
-- uses: csv_records
WITH header_columns AS (
    SELECT file_name, len(names) AS width, generate_subscripts(names, 1)::INT AS column_no,
        unnest(names) AS column_name
    FROM (SELECT file_name, string_split(line, ',') AS names FROM csv_lines WHERE line_no = 1 AND line <> '')
), cells AS (
    SELECT h.file_name, column_no, column_name, fields[column_no] AS cell
    FROM header_columns h LEFT JOIN csv_records r ON r.file_name = h.file_name AND len(fields) = width
)
SELECT file_name, column_no, column_name, count(cell) AS n_values,
    CASE WHEN n_values = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) AND count(try_cast(cell AS BIGINT)) = n_values
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type
FROM cells
GROUP BY file_name, column_no, column_name
