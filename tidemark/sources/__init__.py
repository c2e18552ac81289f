"""Sources and sinks: the landed change feed, snapshots and the change log."""
