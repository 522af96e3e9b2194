-- Export lines as written to and read back from a text folder.
SELECT line AS value FROM ticket_lines
