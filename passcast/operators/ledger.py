"""Provider calls that are made once: every answer is recorded before it is used.

A message can be delivered several times, and a task or a whole job can fail
and run again.  Each answer is written to the shared folder the moment it
arrives, as an object named by the message and the number of its call, and is
looked for there before a call is made.  So no answered call is repeated, and
a message that has a valid answer causes no further calls.
"""

import datetime as dt
import hashlib
import json
import sys
from collections.abc import Callable

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gets a message's row and the number of the call; returns response_id, answered_at (an aware time), status and body, or None.
Provider = Callable[[dict, int], dict | None]

ANSWER_COLUMNS = "calls bigint, response_id bigint, answered_at bigint, status int, body string"


class AnswerStore:
    """Recorded answers as small JSON objects in a folder that all executors share."""

    def __init__(self, folder: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")

    def _path(self, queue: str, message_id: str, number: int) -> str:
        name = hashlib.sha256(json.dumps([queue, message_id, number]).encode()).hexdigest()
        return f"{self.folder}/{name[:2]}/{name}.json"

    def find(self, queue: str, message_id: str, number: int) -> dict | None:
        try:
            with self.files.open_input_stream(self._path(queue, message_id, number)) as file:
                answer = json.loads(file.read())
        except (FileNotFoundError, ValueError):  # never answered, or cut off while it was written
            return None
        return {**answer, "answered_at": dt.datetime.fromisoformat(answer["answered_at"])}

    def record(self, queue: str, message_id: str, number: int, answer: dict) -> None:
        path = self._path(queue, message_id, number)
        self.files.create_dir(path.rsplit("/", 1)[0])
        with self.files.open_output_stream(path) as file:
            file.write(json.dumps({**answer, "answered_at": answer["answered_at"].isoformat()}).encode())


def _no_constant(name):
    raise ValueError(name)


def is_valid_answer(queue: str, status: int | None, body: str | None) -> bool:
    """Whether a response can be flattened: the rule of ``operators.responses`` for a single answer."""
    if status != 200 or body is None:
        return False
    try:
        value = json.loads(body, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return False
    if not isinstance(value, dict):
        return False
    hours = value.get("hourly")
    return isinstance(value.get("info"), dict) if queue == "passes" else isinstance(hours, list) and len(hours) > 0


def call_once(messages: DataFrame, provider_factory: Callable[[], Provider], folder: str, partitions: int) -> DataFrame:
    """Call the provider for every message until it has a valid answer or no delivery is left.

    ``messages`` has one row per ``queue`` and ``message_id`` with its number of
    ``deliveries``, each of which allows one call, and whatever the provider
    needs.  Returns the three columns with ``calls``, and with ``response_id``,
    ``answered_at``, ``status`` and ``body`` of the valid answer, NULL if none
    came.  A provider without an answer counts as called.
    """
    keys = ["queue", "message_id", "deliveries"]
    schema = T.StructType([*(messages.schema[c] for c in keys), *T.StructType.fromDDL(ANSWER_COLUMNS).fields])

    def run(batches):
        provider, store = provider_factory(), AnswerStore(folder)
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                calls, valid = 0, None
                while valid is None and calls < row["deliveries"]:
                    calls += 1
                    answer = store.find(row["queue"], row["message_id"], calls)
                    if answer is None:
                        answer = provider(row, calls)
                        if answer is not None:
                            store.record(row["queue"], row["message_id"], calls, answer)
                    if answer is not None and is_valid_answer(row["queue"], answer["status"], answer["body"]):
                        valid = {**answer, "answered_at": round(answer["answered_at"].timestamp() * 1_000_000)}
                valid = valid or {}
                out.append([*(row[k] for k in keys), calls, *(valid.get(c) for c in ("response_id", "answered_at", "status", "body"))])
            frame = pd.DataFrame(out, columns=[f.name for f in schema.fields])
            yield frame.astype({"response_id": "Int64", "status": "Int32", "answered_at": "Int64"})

    called = messages.repartition(partitions, "queue", "message_id").mapInPandas(run, schema)
    return called.withColumn("answered_at", F.timestamp_micros("answered_at"))
