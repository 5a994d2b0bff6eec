"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job takes the same arguments as a batch job. It processes all new files in its input table,
stops, and returns the stored result. Rerunning it with the same ``out_dir``, on a schedule or after
a failure, resumes from the checkpoint there. Filings can arrive years late, so no job uses a
watermark and late rows are never dropped.
"""
