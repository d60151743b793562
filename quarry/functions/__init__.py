"""Column expressions: tokenizers, address forms, parsing and formatting.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage code generation with no Python on the executors.
"""
