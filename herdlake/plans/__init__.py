"""Jobs over a folder of tables: each function takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. They read the
tables they need from the folder, apply the operators and, where a job has a
durable output, the matching ``write_*`` function persists it.
"""
