"""Jobs that write to the store. Each takes a ``Workspace`` and is safe to interrupt and rerun."""
