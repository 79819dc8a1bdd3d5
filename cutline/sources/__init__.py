"""Read and write text folders, weight files and tables on any Spark-supported file system."""
