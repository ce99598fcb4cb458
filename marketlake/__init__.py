"""marketlake: marketplace exports to a typed lake, gold tables, dashboard
datasets, analyses, estimates, models and streaming jobs on Spark.

Entry points are in :mod:`marketlake.jobs`; reusable DataFrame operators are in
:mod:`marketlake.operators`, column expressions in :mod:`marketlake.functions`,
storage and catalog helpers in :mod:`marketlake.sources`, the lake refresh in
:mod:`marketlake.plans` and Structured Streaming jobs in
:mod:`marketlake.streaming`.
"""
