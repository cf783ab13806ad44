"""Readers and writers."""

from quarry.sources.delimited import (ACCOUNT_SCHEMA, filter_well_formed, read_accounts,
                                      read_csv_inferred, read_delimited, read_skip_header,
                                      skip_headers, split_mixed_records, write_accounts)
from quarry.sources.json import read_json_tables
from quarry.sources.sinks import (write_delimited, write_json, write_key_value, write_lines)
from quarry.sources.text import (adjacency_nodes, assemble_documents, distinct_lines,
                                 parse_adjacency, read_adjacency_list, read_key_value,
                                 read_text_corpus)

__all__ = [
    "ACCOUNT_SCHEMA", "filter_well_formed", "read_skip_header", "read_adjacency_list",
    "read_accounts", "read_csv_inferred", "read_delimited", "skip_headers",
    "split_mixed_records", "write_accounts", "read_json_tables", "write_delimited", "write_json",
    "write_key_value", "write_lines", "adjacency_nodes", "assemble_documents", "distinct_lines",
    "parse_adjacency", "read_key_value", "read_text_corpus",
]
