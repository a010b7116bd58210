"""Readers and writers: raw tables, CSV hand-off files, keyed Parquet marts and
scratch tables under the checkpoint directory."""
