-- Purchase feed lines that cannot be parsed, with the reason.
SELECT file_name, line_no, line, reason FROM purchase_feed_checked WHERE reason IS NOT NULL
