"""Download files on the executors. Like ``decoders``, this module is pickled by value and shipped with each task."""

import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from string import punctuation
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructType

_TIMEOUT_SECONDS = 60


def read_url(url: str) -> bytes:
    """Fetch the content at a URL, percent-encoding the spaces and accents that listings often leave unescaped."""
    with urllib.request.urlopen(
        quote(url, safe=punctuation), timeout=_TIMEOUT_SECONDS
    ) as response:
        return response.read()


@dataclass(frozen=True)
class Downloader:
    """Distributed downloader. ``connections`` is a cluster-wide limit; override ``read`` to add credentials or a proxy."""

    connections: int = 8
    attempts: int = 3
    pause_seconds: float = 2.0
    read: Callable[[str], bytes] = read_url

    def download(self, urls_df: DataFrame) -> DataFrame:
        """Download each row's ``url`` into ``file_bytes``, or set ``problem`` to ``unreachable`` or ``http_<status>``.

        Every action on the result repeats the downloads, so materialise it before reusing it.
        """
        schema = (
            StructType([*urls_df.schema])
            .add("file_bytes", BinaryType())
            .add("problem", StringType())
        )
        return urls_df.repartition(self.connections).mapInArrow(self._responses, schema)

    def _responses(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one batch per file, so that a task holds only one download in memory at a time."""
        for batch in batches:
            for row_index, url in enumerate(batch["url"].to_pylist()):
                content, error_code = self._response(url)
                row = batch.slice(row_index, 1).append_column(
                    "file_bytes", pa.array([content], pa.binary())
                )
                yield row.append_column("problem", pa.array([error_code], pa.string()))

    def _response(self, url: str) -> tuple[bytes | None, str | None]:
        """Fetch a URL and return ``(content, error_code)``, retrying transient failures with linear backoff."""
        error_code = "unreachable"
        for attempt in range(self.attempts):
            time.sleep(attempt * self.pause_seconds)
            try:
                return self.read(url), None
            except HTTPError as error:
                error_code = f"http_{error.code}"
                if (
                    error.code < HTTPStatus.INTERNAL_SERVER_ERROR
                    and error.code != HTTPStatus.TOO_MANY_REQUESTS
                ):
                    break
            except (OSError, HTTPException):
                error_code = "unreachable"
        return None, error_code


cloudpickle.register_pickle_by_value(sys.modules[__name__])
