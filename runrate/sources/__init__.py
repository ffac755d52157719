"""Input readers and table writers for any file system Spark supports."""
