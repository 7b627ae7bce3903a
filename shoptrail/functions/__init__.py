"""Column expressions. All of them run in the JVM and tolerate malformed input."""
