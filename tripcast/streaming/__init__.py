"""Structured Streaming versions of the ingest and refresh jobs.

Every stream runs with a checkpoint, so stopping and restarting resumes
exactly where it left off, and each micro-batch writes idempotently (a
replayed batch rewrites the same data).  ``run_until_caught_up`` processes
everything that has arrived (``availableNow``) and stops, which is how a
scheduler runs them; ``trigger_interval`` runs them continuously instead.
``max_files`` bounds the files per micro-batch, so a backlog is worked off in
batches of bounded size.

No stream drops rows with a watermark: every result must include rows that
arrive late.  State is bounded by keys instead of event time: per-call counts,
at most 500 quotes per currency, one current reading, one row per station-month.
"""
