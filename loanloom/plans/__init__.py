"""The warehouse's model catalog and dependency graph, and the builds that write and validate its models."""
