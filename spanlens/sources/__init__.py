"""Sources: the submission feed, its file log, the correction log and lookups."""
