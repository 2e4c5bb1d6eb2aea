"""Column-level helpers built from Spark's own functions (JVM-side, codegen)."""
