"""Explicit schemas for all job inputs. Schema inference is never used."""

_ENTITIES = "struct<hashtags: array<struct<text: string>>>"
_POINT = "struct<coordinates: array<double>>"
_PLACE = "struct<bounding_box: struct<coordinates: array<array<array<double>>>>>"

# Fields of the post topic's raw JSON payload that are read by at least one job.
STATUS_FIELDS = {
    "id": "bigint",
    "text": "string",
    "lang": "string",
    "timestamp_ms": "string",
    "user": "struct<name: string>",
    "entities": _ENTITIES,
    "coordinates": _POINT,
    "place": _PLACE,
    "delete": "struct<status: struct<id: bigint>>",
}

# Record schema shared by all topics. ``seq`` is unique and orders records with the same key.
MESSAGES = "seq bigint, payload string"

STATUSES = (
    "id bigint, created_at timestamp, user_id bigint, text string, lang string,"
    f" author struct<name: string>, entities {_ENTITIES}, coordinates {_POINT}, place {_PLACE}"
)
STATUS_MESSAGES = "seq bigint, topic_partition int, topic_offset bigint, arrived_at timestamp, payload string"
QUERY_MESSAGES = "seq bigint, sent_at timestamp, payload string"
SUBSCRIPTION_EVENTS = (
    "seq bigint, sent_at timestamp, subscriber bigint, query_id string, action string"
)
STANDING_QUERIES = "query_id string, terms array<string>"
SYNONYM_PAIRS = "word string, synonym string, score double"
SYNONYM_LINES = "line_id bigint, loaded_at timestamp, line string"
KEYED_LINES = "line_id bigint, line string"
WORD_VECTORS = "word string, word_rank bigint, vector array<float>"
DOCUMENTS = "doc_id bigint, text string, lang string"
EMBEDDINGS = "vec_id bigint, embedding array<float>"

INPUT_TABLES = {
    "statuses": STATUSES,
    "status_messages": STATUS_MESSAGES,
    "query_messages": QUERY_MESSAGES,
    "subscription_events": SUBSCRIPTION_EVENTS,
    "standing_queries": STANDING_QUERIES,
    "synonym_pairs": SYNONYM_PAIRS,
    "synonym_lines": SYNONYM_LINES,
    "keyed_lines": KEYED_LINES,
    "word_vectors": WORD_VECTORS,
    "documents": DOCUMENTS,
    "embeddings": EMBEDDINGS,
}
