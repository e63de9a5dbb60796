"""Data jobs on Spark over text files, project dumps, passenger files and a message log."""

# Version of the library; stored tables, models and stream checkpoints are
# kept under it so that outputs written by an older version are never reused.
__version__ = "0.2.0"
