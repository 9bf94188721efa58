"""Sources and sinks: CSV text, trip messages, the topic and the tables."""
