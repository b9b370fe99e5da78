"""Writes line protocol to a time-series database directly from the executors, using the InfluxDB 2 write API."""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, field
from http.client import HTTPConnection, HTTPSConnection
from urllib.parse import urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LineEndpoint:
    """Write endpoint for one bucket. This package must be available on the executors, e.g. via ``--py-files``."""

    url: str
    org: str
    bucket: str
    token: str = field(repr=False)
    lines_per_request: int = 5000
    timeout_seconds: float = 60

    def write(self, lines: DataFrame) -> int:
        """Send the ``line`` column over one connection per task and return the number of lines written.

        A fully or partially rejected request fails the write, so lines are never silently dropped. Retries are
        idempotent because a duplicate point overwrites the original.
        """
        return (
            lines.select("line")
            .mapInArrow(self._send, "lines bigint")
            .agg(F.sum("lines"))
            .first()[0]
            or 0
        )

    def connect(self) -> HTTPConnection:
        parsed_url = urlsplit(self.url)
        connection_cls = (
            HTTPSConnection if parsed_url.scheme == "https" else HTTPConnection
        )
        return connection_cls(parsed_url.netloc, timeout=self.timeout_seconds)

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(self.connect()) as connection:
            for batch in batches:
                for start in range(0, batch.num_rows, self.lines_per_request):
                    self._post(
                        connection,
                        batch["line"].slice(start, self.lines_per_request).to_pylist(),
                    )
                yield pa.record_batch({"lines": [batch.num_rows]})

    def _post(self, connection: HTTPConnection, lines: list[str]) -> None:
        query = urlencode({"org": self.org, "bucket": self.bucket, "precision": "ns"})
        request_path = f"{urlsplit(self.url).path.rstrip('/')}/api/v2/write?{query}"
        headers = {
            "Authorization": f"Token {self.token}",
            "Content-Type": "text/plain; charset=utf-8",
        }
        connection.request("POST", request_path, "\n".join(lines).encode(), headers)
        response = connection.getresponse()
        body = response.read().decode(errors="replace")
        if not 200 <= response.status < 300:
            raise ConnectionError(
                f"{self.url} refused {len(lines)} lines with status {response.status}: {body}"
            )
