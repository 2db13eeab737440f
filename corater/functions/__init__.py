"""Column expressions and small array kernels. Nothing here triggers a Spark job."""
