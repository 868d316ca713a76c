"""Structured Streaming jobs: online training, feed upserts, scoring and progress.

Each job reads a file stream and handles every micro-batch in
``foreachBatch``.  State lives in versioned tables numbered by micro-batch id
under a state folder; a micro-batch whose version already exists is a replay
and changes nothing, and the stream checkpoint lets a restarted job resume
where it stopped.
"""
