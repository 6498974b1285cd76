"""End-to-end jobs: each function takes a session and the folder holding the input tables.

Input tables are Parquet files named ``<table>.parquet`` inside that folder:
``exclusion_rows`` (every stored snapshot row, tagged with its ``snapshot_file``),
``snapshot_files`` (a listing of a landing folder) and ``authority_lines`` (the
delivered legal-authority lookup). Jobs that land files or write tables do so in
a fresh folder under ``spark.checkpoint.dir``.
"""
