-- One row per watched key with the name and ticker of its last line.
SELECT cik, name, ticker FROM watch
