"""Helpers for simulating streaming jobs that crash just before a commit."""

from pathlib import Path

from tillstream.streaming.state import last_committed_batch


def simulate_crash(job):
    """Delete the latest commit from each checkpoint, as if the process had crashed just before writing it."""
    for query in job.queries():
        batch_id = last_committed_batch(job.spark, query.checkpoint)
        for filename in (str(batch_id), f".{batch_id}.crc"):
            Path(query.checkpoint.removeprefix("file:"), "commits", filename).unlink(
                missing_ok=True
            )


def run_with_crashes(replay, inbox, job_type, **settings):
    """Restart the job for each input batch, simulating a crash after every run."""
    for batch in inbox.waiting():
        inbox.land(batch)
        job = replay.job(job_type, inbox.path, **settings).drain()
        simulate_crash(job)
    return job
