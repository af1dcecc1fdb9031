"""Prepare language model training data from a web crawl.

Operators expect documents with `doc_id` (integer) and `text` columns; mixing and packing also require `source`.

- Archiving: `warc`.
- Scoring and classification: `language`, `quality`, `repetition`, `licenses`, `toxicity`.
- Deduplication: `exact_dedup`, `simhash`.
- Dataset assembly: `mixing`, `packing`.

`queries` applies each operator to a directory of tables. See this package's `README.md` for usage.
"""
