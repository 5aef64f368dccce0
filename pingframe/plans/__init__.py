"""Jobs and reports over a folder of landed tables.

Every public function here takes a session and the folder holding the landed
tables (`<folder>/<name>.parquet`) and returns a DataFrame. Jobs that store
results write them to a fresh warehouse below the shared checkpoint folder
and return what they stored.
"""
