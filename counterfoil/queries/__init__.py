"""Every report and job as one call on a folder of extracts: `query(spark, data_dir)`.

The folder is only read. A job that changes stores works on a trial store in the shared work
folder, so any of them can be tried on real data without risk. Beside the code of each package lie
SQL files that state the same results independently; see `counterfoil.queries.definitions`.
"""
