"""Jobs and reports, each exposed as a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a `TraceFolder`. Jobs that write tables run end to end against a new scratch
warehouse and return the data they wrote, so they can be run without affecting production tables.
"""
