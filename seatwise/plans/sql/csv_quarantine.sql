-- The rejected lines.
-- uses: csv_verdicts
SELECT file_name, line_no, feed, line, reason FROM csv_verdicts WHERE reason IS NOT NULL
