"""Column-expression builders: every rule here compiles to built-in Spark
expressions, so it runs inside whole-stage code generation with no Python
worker."""
