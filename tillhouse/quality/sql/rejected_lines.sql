-- Each CSV line that cannot be staged, with the reason.
-- Uses: sources/parsed_lines
SELECT feed, line_text, reason FROM parsed_lines WHERE reason IS NOT NULL
