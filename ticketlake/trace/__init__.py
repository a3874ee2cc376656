"""Debug views of each batch job step, for tracing an unexpected result back to its cause.

The views run the job's own operators over whole tables and retain the lineage that the job drops:
a record's source file, or the raw value alongside the cleaned one.
"""
