"""Structured Streaming versions of the reports over a feed of collector files.

Every stream keeps its progress and state in a checkpoint folder, so a stopped query resumes
where it stopped: files already committed are not read again and state is restored to the last
committed batch. Sinks are idempotent per batch id, so a batch replayed after a failure
replaces its own output instead of adding to it.
"""
