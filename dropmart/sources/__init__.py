"""Sources and sinks: dated drops, landing files, the source registry and warehouse tables."""
