"""Column functions: text, link, message and JSON handling.

All are built from Spark SQL built-ins so they stay inside whole-stage
codegen and work unchanged on batch and streaming DataFrames.
"""
