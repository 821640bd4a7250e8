"""Client for a chat service that accepts ``chat_id`` and ``text`` as JSON via HTTP POST, as bot APIs commonly do."""

import json
import os
import time
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame

DELIVERIES = "msg_offset BIGINT, message STRING, status STRING, error STRING"

# Too Many Requests and Service Unavailable.
_RETRYABLE_STATUS_CODES = (429, 503)
_MAX_BACKOFF_SECONDS = 60


@dataclass(frozen=True)
class ChatService:
    """Sends alerts to a chat service. A ``{token}`` placeholder in ``url`` is replaced with the token.

    ``senders`` is the number of parallel tasks, each with one connection; set it as high as the rate limit allows.
    HTTP 429 and 503 responses are retried once per delay in ``pauses_seconds``; ``Retry-After`` overrides the delay.
    """

    url: str = ""
    chat_id: str = ""
    token: str = field(default="", repr=False)
    senders: int = 4
    timeout_seconds: float = 5
    pauses_seconds: tuple[float, ...] = (1, 4, 16)
    connect: Callable[..., HTTPConnection] | None = field(default=None, repr=False)

    def __post_init__(self):
        if self.token and not (
            self.url.startswith(("https://", "http://")) and self.chat_id
        ):
            raise ValueError(
                "a chat token needs an HTTP address and a chat id to go with it"
            )

    @classmethod
    def from_environment(cls) -> "ChatService":
        """Create a client from the ``PRICETIDE_CHAT_{URL,ID,TOKEN,SENDERS}`` environment variables."""
        settings = (
            os.environ.get(f"PRICETIDE_CHAT_{suffix}", "")
            for suffix in ("URL", "ID", "TOKEN")
        )
        return cls(
            *settings,
            senders=int(os.environ.get("PRICETIDE_CHAT_SENDERS", cls.senders)),
        )

    def deliver(self, alerts: DataFrame) -> DataFrame:
        """Send alerts and return ``DELIVERIES`` rows with status 'sent', 'failed', or 'skipped' if there is no token.

        Messages are sent every time the result is evaluated, so write it only once. A retried task sends duplicates.
        """
        messages = alerts.selectExpr("msg_offset", "message")
        if not self.token:
            return messages.selectExpr(
                "*", "'skipped' AS status", "STRING(NULL) AS error"
            )
        results = messages.repartition(self.senders, "msg_offset").mapInPandas(
            self._poster(), "msg_offset BIGINT, message STRING, error STRING"
        )
        return results.selectExpr(
            "msg_offset",
            "message",
            "IF(error IS NULL, 'sent', 'failed') AS status",
            "error",
        )

    def _poster(self) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Build a self-contained ``mapInPandas`` function, so executors do not need this package installed."""
        url = urlsplit(self.url.replace("{token}", self.token))
        request_target = url._replace(scheme="", netloc="").geturl()
        connect = self.connect or (
            HTTPSConnection if url.scheme == "https" else HTTPConnection
        )
        chat_id = self.chat_id
        timeout = self.timeout_seconds
        retry_delays = self.pauses_seconds

        def post_message(connection: HTTPConnection, text: str) -> str | None:
            body = json.dumps({"chat_id": chat_id, "text": text}).encode()
            for delay in (*retry_delays, None):
                try:
                    connection.request(
                        "POST",
                        request_target,
                        body,
                        {"Content-Type": "application/json"},
                    )
                    response = connection.getresponse()
                    response.read()
                except (OSError, HTTPException) as exc:
                    # Don't retry: the message may have been delivered. Omit the error text, which may leak the token.
                    connection.close()
                    return type(exc).__name__
                if response.status not in _RETRYABLE_STATUS_CODES or delay is None:
                    return (
                        None
                        if response.status // 100 == 2
                        else f"HTTPError {response.status}"
                    )
                connection.close()
                retry_after = response.getheader("Retry-After", "")
                time.sleep(
                    min(int(retry_after), _MAX_BACKOFF_SECONDS)
                    if retry_after.isdecimal()
                    else delay
                )

        def post_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with closing(connect(url.netloc, timeout=timeout)) as connection:
                for batch in batches:
                    errors = [
                        post_message(connection, text) for text in batch["message"]
                    ]
                    yield batch.assign(
                        error=pd.Series(errors, index=batch.index, dtype=object)
                    )

        return post_batches
