"""Column expressions used by the operators; all run inside the JVM."""

from citeaudit.functions.citations import citation_bodies, body_tokens, first_token
from citeaudit.functions.status import status_code, STATUS_LABELS

__all__ = ["citation_bodies", "body_tokens", "first_token", "status_code", "STATUS_LABELS"]
