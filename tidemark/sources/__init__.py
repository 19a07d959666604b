"""Log sources and sinks: JSON payload codec, offset replay, keyed logs, text
lines, versioned keyed tables and ordered replay of landed logs."""
