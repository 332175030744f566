"""DuckDB reference queries for the assistant jobs."""

from datalathe.functions.text import STOP_WORDS
from datalathe.operators.routing import ERROR_REPLY, GENERAL_REPLY

_WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"


def _keywords_sql(text_expr: str) -> str:
    tokens_sql = f"[trim(w, '.,!?') FOR w IN regexp_extract_all({text_expr}, '[^{_WHITESPACE_CHARS}]+')]"
    return f"[k FOR k IN {tokens_sql} IF NOT list_contains({list(STOP_WORDS)}, k)]"


_REQUESTS = "SELECT DISTINCT request_id, lower(query_text) AS text FROM agent_requests"

REQUEST_ROUTING = f"""
WITH routed AS (
    SELECT request_id,
           CASE WHEN text IS NULL THEN 'error' WHEN contains(text, 'calculate') THEN 'calculation'
                WHEN contains(text, 'keywords') THEN 'keywords' ELSE 'general' END AS response_type,
           regexp_replace(
               replace(text, CASE response_type WHEN 'calculation' THEN 'calculate' WHEN 'keywords' THEN 'keywords' END,
                       ''),
               '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g') AS payload
    FROM ({_REQUESTS}))
SELECT *, CASE WHEN response_type = 'keywords' THEN {_keywords_sql("payload")} END AS keywords,
       json_object('type', response_type, 'result', CASE response_type
           WHEN 'calculation' THEN to_json(payload) WHEN 'keywords' THEN to_json(keywords)
           WHEN 'general' THEN to_json('{GENERAL_REPLY}') ELSE to_json('{ERROR_REPLY}') END)::VARCHAR AS response
FROM routed
"""

KEYWORD_COUNTS = f"""
SELECT keyword, count(*) AS n, count(DISTINCT request_id) AS n_requests
FROM (SELECT request_id, unnest({_keywords_sql("text")}) AS keyword FROM ({_REQUESTS})) GROUP BY keyword
"""
