"""Structured Streaming jobs that update their outputs as files arrive.

Each job has a `start` function that takes input and output paths and returns its active queries.
Checkpoints are stored under the output path, so a restarted job resumes where it stopped. The named
queries run a job over all available data in an input folder and return the result.
"""
