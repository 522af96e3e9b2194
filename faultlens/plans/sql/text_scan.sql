-- Export lines read back from CRLF-terminated export files.
SELECT line AS value FROM ticket_lines
