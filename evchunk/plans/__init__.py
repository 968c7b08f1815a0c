"""Jobs: each reads the input tables under a folder and returns a DataFrame.

Job functions take ``(spark, tables_dir)``; the operators they call take and
return DataFrames and can be reused on any store with the same columns.
"""
