"""Training-data jobs: filtering, deduplicating, scoring, searching and encoding
text corpora held as Spark tables.

Each module holds one operator with a general interface over DataFrames;
:mod:`marketlake.llm.jobs` applies them to a folder of tables.
"""
