"""HTTP client that provides the sender and fetchers for a remote store."""

import http.client
import urllib.error
import urllib.request
from dataclasses import dataclass

from tagtide.remote.sending import Attempt

# The store's endpoints for writes, plain queries, expression queries and name lookups.
PUT_PATH = "/api/put"
QUERY_PATH = "/api/query"
EXPRESSION_PATH = "/api/query/exp"
SUGGEST_PATH = "/api/suggest"


@dataclass(frozen=True)
class HttpStore:
    """HTTP client for the store at ``url``. Its methods can be passed as senders or fetchers."""

    url: str
    timeout_s: float = 60.0

    def put(self, attempt: Attempt) -> int:
        """Send a write request."""
        return self._post(PUT_PATH, attempt.payload)[0]

    def query(self, request: str) -> tuple[int, str]:
        """Execute a plain query."""
        return self._post(QUERY_PATH, request)

    def query_expression(self, request: str) -> tuple[int, str]:
        """Execute an expression query."""
        return self._post(EXPRESSION_PATH, request)

    def suggest(self, request: str) -> tuple[int, str]:
        """Execute a name lookup."""
        return self._post(SUGGEST_PATH, request)

    def _post(self, endpoint: str, body: str) -> tuple[int, str]:
        request = urllib.request.Request(
            self.url.rstrip("/") + endpoint,
            body.encode(),
            {"Content-Type": "application/json"},
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
                return response.status, response.read().decode()
        except urllib.error.HTTPError as http_error:
            return http_error.code, http_error.read().decode(errors="replace")
        except http.client.HTTPException as protocol_error:
            raise ConnectionError(repr(protocol_error)) from protocol_error
