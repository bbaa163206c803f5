"""Sources and sinks: batch datasets, streams and result tables."""
