"""Column expressions for ids, dates and report lines. All are evaluated in the JVM."""
