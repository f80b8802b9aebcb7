"""Column expressions.  Each function takes and returns ``Column`` objects, so
they stay inside Spark's generated code and never leave the JVM."""
