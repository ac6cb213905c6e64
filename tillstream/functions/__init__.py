"""Column expressions for dates, JSON and text; all of them run inside the JVM."""
