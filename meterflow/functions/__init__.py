"""Column expressions that normalize raw text into typed values.

Every function takes and returns a ``Column`` built only from Spark's
built-in expressions, so the work stays inside whole-stage code generation.
"""
