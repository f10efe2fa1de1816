"""Sources and sinks: table loading, CSV uploads, weather payloads, exports."""
