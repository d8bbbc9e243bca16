"""Column expressions shared by the plans. All are built-in Spark functions, so they
run inside whole-stage codegen."""
