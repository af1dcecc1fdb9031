"""Input table schemas for the corpus queries. All columns are nullable."""

from ridgeway.sources.tables import Table

# Plain-text documents with their declared language and source.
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
# Binary labels (0 or 1) for a subset of the documents.
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
# Raw crawled web pages.
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
