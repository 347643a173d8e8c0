"""Generate small random tables covering the edge cases that the schemas allow.

All data is synthetic, and much of the text is deliberately corrupted. Numeric values cluster
around the boundaries at which the operators split keys into words, pages and chunks.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablefeed.tables import SCHEMAS
from tests.support import at

ALL_SCHEMAS = {
    **SCHEMAS,
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
    "lineitem": "l_orderkey BIGINT, l_quantity DOUBLE",
}
BOUNDARY_VALUES = [
    -(2**34),
    -4096,
    0,
    0,
    0,
    0,
    64,
    4096,
    2**14,
    2**20,
    2**31,
    2**34,
    2**40,
    2**61,
]
KEYS = [None, "", " ", "a", "A", "a ", "é", "é", "\U0001f600", "～", "null"]
PAYLOADS = [
    '{"metric":"a","reading":1.5}',
    ' {"reading":-2e3,"note":"x\\n\\u00e9 ","other":[1,{"b":2}]}\n',
    '{"metric":null,"reading":12345678901234567890123}',
    '{"Metric":1}',
    "{}",
    '{"metric":5}',
    '{"reading":"7"}',
    '{"note":["x"]}',
    '{"reading":true}',
    '{"metric":"a"} trailing',
    '{"metric":"a","read',
    '[{"metric":"a"}]',
    "null",
    "",
    "plain\r\ntext \\n ] *** ",
]
MALFORMED_OFFSETS = [
    None,
    "",
    "5",
    '{"rowNum":',
    '{"rowNum":"5"}',
    '{"rowNum":5.0}',
    '{"rownum":5}',
    '{"rowNum":9223372036854775808}',
    '{"rowNum":5}}',
    '[{"rowNum":5}]',
    '{"partitionOffsets":[]}',
    '{"partitionOffsets":{"partition":1,"offset":1}}',
    '{"partitionOffsets":"[]"}',
    '{"partitionOffsets":[null]}',
    '{"partitionOffsets":[{"partition":1,"offset":2},{"partition":2}]}',
    '{"partitionOffsets":[{"partition":2147483648,"offset":2}]}',
    '{"partitionOffsets":[{"partition":"1","offset":2}]}',
    '{"rowNum":1.5,"partitionOffsets":[{"partition":1,"offset":2,"note":{}}]}',
    ' {"partitionOffsets":7, "rowNum" : 3 }\n',
]
OPTION_KEYS = [
    "partitions",
    "PARTITIONS",
    "rowsPerPartition",
    "start",
    "End",
    " end",
    "other",
    None,
]
VALID_INTEGERS = ["1", "2", "3", "+007", "0", "-4", "12", "0000000000002"]
INVALID_INTEGERS = ["2147483648", "2\n", " 2", "2.0", "٢", "", None]
MODES = [
    None,
    "append",
    "APPEND",
    "overwrite",
    "Complete",
    "update",
    "Update",
    "ignore",
    "ErrorIfExists",
    "other",
]
FEED_IDS = [1, 1, 1, 2, 3, 4, 5, 6]
JOB_IDS = [f"job-{number}" for number in range(24)] + ["\U0001f600", "～", "", "JOB-1"]
FOLDERS = ["out", "out", "out", "Out", "out ", "", "a", "b", "c", "d"]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.positions = sorted(
            {
                (self.pick(FEED_IDS), self.partition(), self.number())
                for _ in range(2500)
            }
        )
        self.positions += [(7, 1, offset) for offset in range(-5, 200) if offset != 128]
        self.payload = {position: self.pick(PAYLOADS) for position in self.positions}
        self.feed_of = {job_id: self.pick([*FEED_IDS, 7, 99]) for job_id in JOB_IDS}
        self.epochs = sorted(
            {(self.job(), self.pick([0, 1, 2, abs(self.number())])) for _ in range(150)}
        )

    def write(self, output_dir: Path, empty: bool = False) -> str:
        for name, ddl in ALL_SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = [] if empty else getattr(self, name)()
            self.random.shuffle(rows)
            arrow_table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
            pq.write_table(arrow_table, output_dir / f"{name}.parquet")
        return str(output_dir)

    def number(self) -> int:
        return self.pick(BOUNDARY_VALUES) + self.random.randint(-8, 12)

    def partition(self) -> int:
        return self.pick([1, 1, 1, 2, 3, 0, -1, 9])

    def job(self) -> str:
        return self.pick([JOB_IDS[0], self.pick(JOB_IDS), self.pick(JOB_IDS)])

    def instant(self):
        minutes = self.pick(
            [0, 0, 1440 * self.random.randint(-5, 4)]
        ) + 30 * self.random.randint(-6, 6)
        return at(minutes) + timedelta(microseconds=self.pick([0, 0, 0, 1, -1]))

    def maybe(self, value):
        return self.pick([value, value, value, value, None])

    def some(self, factory, max_length: int) -> list | None:
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.random.randint(0, max_length))]
        )

    def with_copies(self, rows: list) -> list:
        return (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + rows[:1] * (len(rows) // 2)
        )

    def feeds(self):
        step_sizes = [None, 0, -2, 1, 3, 70, 2**31 - 1]
        rows = [
            (feed, None, self.pick([-1, 0, 2, 3]), self.number(), self.pick(step_sizes))
            for feed in (2, 3, 4, 5, 8)
        ]
        return [*rows, (1, "busy", 3, -3, 4), (7, "dense", 1, -1, 70)]

    def feed_records(self):
        rows = [
            (
                *position,
                self.instant(),
                self.maybe(self.instant()),
                self.pick(KEYS),
                payload,
            )
            for position, payload in self.payload.items()
        ]
        return self.with_copies(rows)

    def source_requests(self):
        read_modes = [
            "batch",
            "Batch",
            "microbatch",
            "CONTINUOUS",
            "continuous",
            "batch ",
            "",
            None,
        ]

        def make_option():
            return {
                "opt_key": self.pick(OPTION_KEYS),
                "opt_value": self.pick(VALID_INTEGERS + INVALID_INTEGERS),
            }

        triggers = [None, -1, 0, 1, 3]
        durations = [None, -900, 499, 500, 9000]
        return [
            (
                request_id,
                self.pick(read_modes),
                self.some(make_option, 4),
                self.pick(triggers),
                self.pick(durations),
            )
            for request_id in range(400)
        ]

    def replay_requests(self):
        starts = [self.number() for _ in range(90)]
        ends = [
            self.pick([start - 1, start, start + 2, start + 3, start + 5, start + 9])
            for start in starts
        ]
        rows = [
            (self.pick([*FEED_IDS, 99]), self.maybe(start), self.maybe(end))
            for start, end in zip(starts, ends)
        ]
        rows += [
            (self.pick([2, 7]), self.number(), self.number()) for _ in range(10)
        ] + [(3, -(2**63), 2**63 - 1)]
        return [(request_id, *row) for request_id, row in enumerate(rows + rows[:5])]

    def saved_marks(self):
        rows = [
            (
                self.pick([1, 2]),
                self.pick([1, 2, 6, 7, 99]),
                self.partition(),
                self.number(),
                self.instant(),
            )
            for _ in range(70)
        ]
        return self.with_copies(rows)

    def write_jobs(self):
        def make_column_spec():
            names = ["a", "A", "b", "b ", "", None]
            types = ["int", "INT", "date", None]
            return {"col_name": self.pick(names), "col_type": self.pick(types)}

        return [
            (
                job_id,
                self.pick(["batch", "microbatch", "continuous", "BATCH"]),
                self.feed_of[job_id],
                self.maybe(self.pick(FOLDERS)),
                self.pick(FOLDERS),
                self.pick(MODES),
                self.pick([None, 0, 30_000, 2**31 - 1]),
                self.instant(),
                self.maybe(self.pick([*JOB_IDS, job_id, "gone"])),
                self.some(make_column_spec, 5),
            )
            for job_id in JOB_IDS
            if job_id != JOB_IDS[3]
        ]

    def checkpoint_log(self):
        def make_offset_json():
            size = self.random.randint(1, 4)
            partition_offsets = [
                {"partition": self.partition(), "offset": self.number()}
                for _ in range(size)
            ]
            valid_offsets = [
                json.dumps({"rowNum": self.number()}),
                json.dumps({"partitionOffsets": partition_offsets}),
            ]
            return self.pick([*valid_offsets, self.pick(MALFORMED_OFFSETS)])

        rows = [
            (*epoch, self.instant(), make_offset_json(), self.pick([True, True, False]))
            for epoch in self.epochs[5:]
        ]
        rows += [
            ("broken", epoch, at(0), offset_json, True)
            for epoch, offset_json in enumerate(MALFORMED_OFFSETS)
        ]
        return self.with_copies(rows)

    def task_attempts(self):
        attempts = sorted(
            {
                (*self.pick(self.epochs), self.pick([0, 1]), self.pick([0, 1]))
                for _ in range(200)
            }
        )
        outcomes = ["committed", "committed", "aborted", "Committed", None]
        rows = []
        for attempt in attempts:
            start_fields = (
                self.pick(KEYS),
                self.number() % 999 - 9,
                self.maybe(self.number()),
                self.instant(),
            )
            rows.append(
                (
                    *attempt,
                    *start_fields,
                    self.maybe(self.instant()),
                    self.pick(outcomes),
                )
            )
        return self.with_copies(rows)

    def commit_log(self):
        def make_receipt():
            choices = {
                "partition_id": [0, 1, 1, -1, 5],
                "attempt_number": [0, 0, 1],
                "row_count": [0, 1, 2, 3],
            }
            return {
                name: self.pick([self.pick(values)] * 9 + [None])
                for name, values in choices.items()
            }

        def make_decision():
            status = self.pick(
                [
                    "committed",
                    "committed",
                    "committed",
                    "aborted",
                    "aborted",
                    "COMMITTED",
                ]
            )
            return status, self.instant() + timedelta(seconds=self.pick([0, 10, 30]))

        return [
            (
                commit_id,
                *self.pick(self.epochs),
                *make_decision(),
                self.pick([-1, 0, 2, 2]),
                self.some(make_receipt, 5),
            )
            for commit_id in sorted({self.number() for _ in range(900)})
        ]

    def staged_rows(self):
        rows = {}
        for _ in range(2500):
            job_id, epoch = self.pick(self.epochs)
            position = (
                self.feed_of[job_id],
                self.pick([1, 1, 2]),
                self.pick([self.number(), 1, 2]),
            )
            value = self.pick([self.payload.get(position, "made up")] * 4 + ["cut"])
            rows[
                job_id, epoch, self.pick([0, 1]), self.pick([0, 0, 1]), *position[1:]
            ] = (self.pick(KEYS[:4]), value)
        return self.with_copies([(*key, *values) for key, values in rows.items()])

    def console_lines(self):
        line_keys = sorted(
            {(self.pick([1, 1, 1, 2, 3]), self.number()) for _ in range(3000)}
        )
        return self.with_copies(
            [(*line_key, self.damaged(self.line())) for line_key in line_keys]
        )

    def line(self) -> str:
        job_id = self.pick(["a-1", "a-1", "B", "c", "d", "e_f"])
        partition_id = self.pick(["0", "1", "01"])
        attempt = self.pick(["0", "1"])
        offset, start, end = (
            self.pick([-64, 0, 64, 999_999_995]) + self.random.randint(-2, 6)
            for _ in range(3)
        )
        range_text = f'in range of ({{"rowNum":{start}}} through {{"rowNum":{end}}}]'
        suffix = self.pick(
            [f"of {end}", range_text, f"in range of {start} and {end}", "", "?"]
        )
        label = f"[Partition: {self.pick([1, '002'])} || Row {offset} {suffix}]"
        body = self.pick(
            [label] * 3
            + ["[]", f"[{self.pick(PAYLOADS)}]", ">>> ABORTED <<<", "[>>> ABORTED <<<]"]
        )
        task_line = f"JobId: {job_id} | Partition: {partition_id}, AttemptNumber: {attempt} | *** {body} ***"
        action = (
            "Aborting" if job_id == "B" and self.random.random() < 0.5 else "Commiting"
        )
        driver_lines = [
            f"{action}: JobId = {job_id}, mode = Append with the following 02 commit messages",
            f"Commiting: queryId = {job_id}, epochId = {partition_id}, mode = Update",
            "null",
            *[f"CommitMessage({job_id},{partition_id},{attempt})"] * 3,
        ]
        return self.pick([task_line, self.pick(driver_lines)])

    def damaged(self, line: str) -> str | None:
        return self.pick(
            [line] * 16
            + [line + "\n", " " + line, line[:-3], line + line, line.lower(), None]
        )

    def events(self):
        event_types = [
            "click",
            "view",
            "error",
            "purchase",
            "signup",
            "Click",
            "",
            None,
        ]
        local_time = at(0).replace(tzinfo=None)
        rows = [
            (
                self.number(),
                self.maybe(local_time),
                None,
                self.pick(event_types),
                0.5,
                "{}",
            )
            for _ in range(90)
        ]
        return self.with_copies(rows)

    def lineitem(self):
        return [(4 * (self.number() // 4), None) for _ in range(20)]
