"""Measure the cost of Spark actions in the local test session."""

from pathlib import Path


def measure_shuffle_bytes(spark, action):
    """Run an action and return the total size in bytes of the shuffle files it writes."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def get_file_size(path):
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    action()
    return sum(map(get_file_size, list_shuffle_files() - existing_files))
