"""Generic DataFrame operators: typing landed records, last-write dedup, keys, upserts, checks."""
