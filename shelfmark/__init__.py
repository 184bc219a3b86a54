"""Load, flatten, profile and analyse snapshots of a scholarly catalogue with Spark."""
