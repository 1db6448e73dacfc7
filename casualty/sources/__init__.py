"""Sources and sinks: the raw feed reader, the lookups and the stored fact table."""
