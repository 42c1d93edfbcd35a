"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads the tables it needs from ``source_dir`` (one Parquet
dataset per table), runs its plan and returns the result as a DataFrame.
Jobs that keep state (ledger runs, upserted tables, streams) write under a
fresh folder inside the session's shared ``spark.checkpoint.dir`` unless an
output folder is given.
"""
