"""DataFrame operators: repeated-key quarantine, change-aware merges, replay, reports."""
