"""Row sources, audited sinks and offset operators for Spark batch and streaming jobs."""

import sys

from pyspark import cloudpickle

from tablefeed.registry import register
from tablefeed.session import build_session
from tablefeed.sinks.changes import read_changes
from tablefeed.sinks.checksums import compare_folders, verify_folder
from tablefeed.sinks.formats import (
    ConcurrentWriteError,
    FolderExistsError,
    SchemaConflictError,
)
from tablefeed.sinks.key_filters import find_keys
from tablefeed.sinks.reading import (
    read_abort_lines,
    read_committed,
    read_decisions,
    read_epoch,
    read_epochs,
    read_receipts,
    read_task_aborts,
    unreferenced_files,
)
from tablefeed.sinks.summaries import Summaries
from tablefeed.sinks.writing import (
    assign_writers,
    compact,
    for_each_epoch,
    write_audited,
    write_epoch,
    write_stream_audited,
    write_stream_text_lines,
    write_text_lines,
)
from tablefeed.sources.readers import (
    batch_rows,
    low_latency_rows,
    microbatch_rows,
    paced_rows,
)

# Pickle by value so the code ships with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ConcurrentWriteError",
    "FolderExistsError",
    "SchemaConflictError",
    "Summaries",
    "assign_writers",
    "batch_rows",
    "build_session",
    "compact",
    "compare_folders",
    "find_keys",
    "for_each_epoch",
    "low_latency_rows",
    "microbatch_rows",
    "paced_rows",
    "read_abort_lines",
    "read_changes",
    "read_committed",
    "read_decisions",
    "read_epoch",
    "read_epochs",
    "read_receipts",
    "read_task_aborts",
    "register",
    "unreferenced_files",
    "verify_folder",
    "write_audited",
    "write_epoch",
    "write_stream_audited",
    "write_stream_text_lines",
    "write_text_lines",
]
