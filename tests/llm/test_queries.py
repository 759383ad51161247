"""The jobs over a data folder, against plain versions of what they report."""

import hashlib
import re

from stockshift.llm import queries

KINDS = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def test_strong_secrets_equal_plain_search(spark, odd):
    found = {r.doc_id: r for r in queries.document_secrets(spark, odd).collect()}
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    assert set(found) == {d.doc_id for d in docs} and sum(r.n_assign + r.n_access + r.n_hex for r in found.values()) > 0
    for doc in docs:
        spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}", kind) for rank, (kind, (pattern, least)) in enumerate(KINDS.items())
                 for m in re.finditer(pattern, doc.text or "") if len(m[1]) >= least]
        row, told = found[doc.doc_id], ",".join(s[2] for s in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[3] == kind for s in spans) for kind in KINDS]
        assert set(told.split(",")) - {""} <= set(row.spans.split(","))


def test_archived_pages_keep_their_payloads(spark, odd):
    found = {r.page_id: (r.payload_bytes, r.payload_digest) for r in queries.page_archives(spark, odd).collect()}
    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    payload = {p.page_id: (p.html or "").encode() for p in pages}
    assert found == {page: (len(p), hashlib.sha1(p).hexdigest()) for page, p in payload.items()}
