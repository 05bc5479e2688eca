"""Jobs: the resumable study pipeline and one ready-to-run job per query."""
