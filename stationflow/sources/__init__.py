"""Sources: table scans, reply parsing, archive scans and the keyed fetch."""
