"""Readers: raw text lines, JSON documents and stored tables."""

from siltworks.sources.files import (
    documents_from_table,
    read_document_files,
    read_json_documents,
    read_raw_lines,
)
from siltworks.sources.tables import read_table

__all__ = [
    "documents_from_table",
    "read_document_files",
    "read_json_documents",
    "read_raw_lines",
    "read_table",
]
