-- What became of each file's lines once all have arrived.
-- uses: csv_verdicts
SELECT file_name, l.feed,
    count(v.line) - count(reason) AS n_accepted,
    count(reason) AS n_rejected,
    count(*) FILTER (line_no > 1 AND l.line = '') AS n_empty
FROM csv_lines l LEFT JOIN csv_verdicts v USING (file_name, line_no)
GROUP BY file_name, l.feed
