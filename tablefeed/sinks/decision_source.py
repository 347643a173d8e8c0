"""The decisions of an audited folder as a stream, whose offset is the number of the next decision."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tablefeed.sinks.ledger import Entry, Ledger

MAX_DECISIONS_PER_EPOCH = 1000


class DecisionReader(DataSourceStreamReader):
    """Reads decisions in ID order. Polling for new decisions lists only the newest ledger subdirectory.

    After a restart, Spark plans the checkpointed range before requesting the latest offset, which restores
    the reader's position.
    """

    def __init__(self, path: str, limit: int):
        self.ledger = Ledger(path)
        self.limit = limit
        self.planned = 0

    def initialOffset(self) -> dict:
        return {"nextDecision": 0}

    def latestOffset(self) -> dict:
        return {"nextDecision": min(self.ledger.next_id(), self.planned + self.limit)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        decision_ids = range(start["nextDecision"], end["nextDecision"])
        if decision_ids.stop < decision_ids.start:
            raise ValueError(
                f"{self.ledger.folder.uri} has fewer decisions than the checkpoint has seen"
            )
        self.planned = max(self.planned, decision_ids.stop)
        return [InputPartition(decision_ids)]

    def read(self, partition: InputPartition) -> Iterator[Entry]:
        yield from self.ledger.entries_in(partition.value)


class DecisionSource(DataSource):
    """``format("audit_log")``: streams a folder's decisions, at most ``maxDecisionsPerTrigger`` per micro-batch."""

    @classmethod
    def name(cls) -> str:
        return "audit_log"

    def schema(self) -> str:
        return "commit_id BIGINT, decision STRING, write_mode STRING, epoch_id BIGINT, job_id STRING"

    def streamReader(self, schema: StructType) -> DecisionReader:
        limit = int(self.options.get("maxDecisionsPerTrigger", MAX_DECISIONS_PER_EPOCH))
        return DecisionReader(self.options["path"], limit)
