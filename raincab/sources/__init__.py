"""Sources and sinks: raw tables, delivered text files and stored stage outputs."""
