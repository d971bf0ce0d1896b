"""Column expressions shared by the jobs. All run inside the JVM except the
printed-dict reader, which is an Arrow-batched pandas UDF."""
