"""Jobs: compositions of sources, operators and sinks into named queries."""
