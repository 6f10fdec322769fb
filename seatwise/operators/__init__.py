"""DataFrame transformations, independent of storage paths and file formats.

Each operation in a column expression requires several JVM calls. Large expressions used by nearly every job
and micro-batch are therefore memoised with ``@cache``, so they are built once per set of rules.
"""
