"""Column expressions that use only Spark built-ins, so no Python runs on the executors."""
