"""Readers: typed event tables, raw lines with quarantine, delimited-file tables declared by API or
SQL, topic messages decoded with a schema, and catalog tables."""
