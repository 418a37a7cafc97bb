"""Batch queries and jobs over the retail tables, organized by subject area.

Each query is a function of ``(spark, data_dir)``. Jobs that write output also take ``output_dir``.
The underlying DataFrame transformations are also public.
"""
