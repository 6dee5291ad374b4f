"""Data sources for loads: databases, files, tables and text exports."""
