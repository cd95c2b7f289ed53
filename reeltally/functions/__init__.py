"""Column expressions for parsing and transforming raw fields. All of them run in the JVM."""
