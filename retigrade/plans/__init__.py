"""Whole jobs over a folder of project tables, one function per report.

Each public function takes ``(spark, root)``, where ``root`` is the folder that
holds the tables as ``<name>.parquet``, and returns the report as a DataFrame.
Jobs that must leave tables behind write them under the session's output folder
(see :func:`retigrade.session.output_root`).
"""
