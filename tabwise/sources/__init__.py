"""Sources and sinks: tables, raw CSV extracts, the run store and artifacts."""
