-- Rejected sales feed lines with the first check they fail.
SELECT file_name, line_no, line, reason FROM sales_feed_checked WHERE reason IS NOT NULL
