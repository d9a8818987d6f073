"""Dense linear algebra on bounded blocks of rows. Spark partitions the data and runs these kernels in its tasks."""
