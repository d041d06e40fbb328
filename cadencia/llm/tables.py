"""Corpus table definitions and their schemas."""

from cadencia.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)

LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})

PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})

CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)
