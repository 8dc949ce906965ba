"""Incremental jobs on Structured Streaming: the funnel and user profiles kept current as log files arrive."""
