"""Streaming jobs. Each processes new input files and returns its persisted result.

Rerunning a job with the same ``out_dir`` resumes from the checkpoint saved there. State is stored
in Parquet tables with no watermark, so late data is never dropped.
"""
