"""The mart merge driven by a stream of landed extract files."""
