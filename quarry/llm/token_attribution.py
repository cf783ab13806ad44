"""Token counts per field and section of documents that are encoded whole.

Encoding sections one by one gives other tokens than the model will see. So a
document is encoded once, the tokens' spans are laid over the spans of its
sections, and every token is counted in exactly one section.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import text_encoder, tokenizer_file
from quarry.llm.staging import text_or_empty
from quarry.session import read_table


def owners(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """The section of each token; both tile the same bytes.

    A token across borders belongs to the section with most of its bytes, and
    to the earliest of several.
    """
    starts = np.concatenate(([0], token_ends))[:-1].astype(np.int64)
    out = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    for i in np.flatnonzero(last > out):
        sections = np.arange(out[i], last[i] + 1)
        borders = np.concatenate(([starts[i]], section_ends[out[i]:last[i]], [token_ends[i]]))
        out[i] = sections[np.argmax(np.diff(borders))]
    return out


def attribute_tokens(docs: DataFrame, tokenizer: str, fields: list[str],
                     doc_id: str = "doc_id") -> DataFrame:
    """One row per line of each field: ``doc_id``, ``field``, ``section``, ``start``, ``n_bytes``,
    ``n_tokens``.

    The fields of a document are joined by line feeds and encoded as one text.
    Sections are lines, counted from 0 in each field; a line feed belongs to
    the line it ends; vocabularies that drop white space have no token for it. ``start`` is the section's first byte in the joined text. A null
    field counts as empty, and an empty field has one section without bytes or
    tokens of its own. Rows that repeat are counted again.
    """
    def count(batches):
        encoder = text_encoder(tokenizer)
        lengths = encoder.token_bytes()
        for batch in batches:
            out = {name: [] for name in ("doc_id", "field", "section", "start", "n_bytes", "n_tokens")}
            for doc, *texts in zip(*(c.to_pylist() for c in batch.columns)):
                lines = [text.encode().split(b"\n") for text in texts]
                sizes = np.array([len(x) + 1 for own in lines for x in own], np.int64)
                sizes[-1] -= 1
                ends, whole = np.cumsum(sizes), "\n".join(texts)
                if encoder.keeps_space:
                    ids = np.frombuffer(encoder.encode(whole), "<u4")
                    owner = owners(np.cumsum(lengths[ids]), ends)
                else:
                    # White space parts the tokens, so none crosses a line's end.
                    line_ends = np.cumsum([len(line) + 1 for line in whole.split("\n")])
                    owner = np.searchsorted(line_ends, np.array(encoder.token_starts(whole), np.int64), "right")
                out["doc_id"] += [doc] * len(sizes)
                out["field"] += [name for name, own in zip(fields, lines) for _ in own]
                out["section"] += [i for own in lines for i in range(len(own))]
                out["start"].append(ends - sizes)
                out["n_bytes"].append(sizes)
                out["n_tokens"].append(np.bincount(owner, minlength=len(sizes)))
            for name in ("start", "n_bytes", "n_tokens"):
                out[name] = np.concatenate(out[name] or [np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("doc_id", pa.int64()), ("field", pa.string()), *(
                    (name, pa.int64()) for name in ("section", "start", "n_bytes", "n_tokens"))]))

    rows = docs.select(F.col(doc_id).cast("long").alias("_doc"),
                       *[text_or_empty(name).alias(f"_field{i}") for i, name in enumerate(fields)])
    return rows.mapInArrow(count, "doc_id long, field string, section long, start long, "
                                  "n_bytes long, n_tokens long")


def document_line_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every line of the documents table, from whole encoded documents."""
    return attribute_tokens(read_table(spark, tables, "documents"),
                            tokenizer_file("byte_bpe_50k.json"), ["text"])
