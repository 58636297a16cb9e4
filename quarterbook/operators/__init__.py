"""DataFrame transformations that are independent of where their input is stored.

Most are lazy. Those that number rows, resolve chains, match text, detect hot keys or reuse an expensive
result trigger Spark jobs when called, and write intermediate results to the session's shared scratch directory.
"""
