"""Input table readers and result storage on the cluster's shared file system."""
