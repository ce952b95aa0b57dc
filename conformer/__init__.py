"""Conformer: incremental organisation master-data refresh and report data assembly on Spark.

Entry points taking ``(spark, tables_dir)`` live in ``conformer.queries``; the jobs behind them in
``conformer.plans`` and ``conformer.streaming``, built from the operators in ``conformer.operators``.
"""
