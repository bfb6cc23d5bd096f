"""Column expressions shared by the warehouse jobs (all JVM-side built-ins,
except Unicode normalization, which Spark does not provide)."""
